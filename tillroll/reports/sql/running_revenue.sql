select left(invoice_date::varchar, 7) as year_month,
       sum(unit_price * quantity)::decimal(20, 2) as revenue,
       (sum(revenue) over (order by year_month nulls first))::decimal(20, 2) as cumulative_revenue
from invoice_lines join invoices using (invoice_id)
group by year_month
order by year_month nulls first
