select left(invoice_date::varchar, 7) as year_month,
       sum(unit_price * quantity)::decimal(20, 2) as revenue,
       (((sum(revenue) over recent * 1000)::hugeint // nullif(count(revenue) over recent, 0))
           ::decimal(30, 0) * 0.001)::decimal(20, 2) as moving_avg_3m
from invoice_lines join invoices using (invoice_id)
group by year_month
window recent as (order by year_month nulls first rows 2 preceding)
order by year_month nulls first
