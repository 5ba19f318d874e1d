select country, count(distinct customer_id) as n_customers,
       count(distinct invoice_id) as n_invoices,
       sum(unit_price * quantity)::decimal(20, 2) as revenue
from invoice_lines join invoices using (invoice_id) join customers using (customer_id)
group by all
order by revenue desc nulls last, country nulls first
