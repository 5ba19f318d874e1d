select 'v_sales_by_country' as view_name, count(distinct [country]) as n_rows,
       sum(unit_price * quantity)::decimal(20, 2) as revenue
from invoice_lines join invoices using (invoice_id) join customers using (customer_id)
union all
select 'v_monthly_sales', count(distinct [date_trunc('month', invoice_date)]),
       sum(unit_price * quantity)::decimal(20, 2)
from invoice_lines join invoices using (invoice_id)
union all
select 'v_product_sales', count(distinct track_id), sum(unit_price * quantity)::decimal(20, 2)
from invoice_lines semi join tracks using (track_id)
