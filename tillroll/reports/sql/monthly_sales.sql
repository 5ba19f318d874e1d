select left(invoice_date::varchar, 7) as year_month, count(distinct invoice_id) as n_invoices,
       sum(quantity)::bigint as units_sold, sum(unit_price * quantity)::decimal(20, 2) as revenue
from invoice_lines join invoices using (invoice_id)
group by all
order by year_month nulls first
