select month(invoice_date) as month, monthname(invoice_date) as month_name,
       count(distinct [year(invoice_date)]) as months_observed,
       (((sum(unit_price * quantity) * 1000)::hugeint
           // nullif(count(distinct [year(invoice_date)])
                     filter (unit_price * quantity is not null), 0)
        )::decimal(30, 0) * 0.001)::decimal(20, 2) as avg_monthly_revenue
from invoice_lines join invoices using (invoice_id)
group by all
order by month nulls first
