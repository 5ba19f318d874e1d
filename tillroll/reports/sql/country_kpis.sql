select country, count(distinct customer_id) as n_customers,
       count(distinct invoice_id) as n_invoices,
       sum(unit_price * quantity)::decimal(20, 2) as revenue,
       (((revenue * 1000)::hugeint // n_customers)::decimal(30, 0) * 0.001)::decimal(20, 2)
           as revenue_per_customer,
       (((revenue * 1000)::hugeint // n_invoices)::decimal(30, 0) * 0.001)::decimal(20, 2)
           as avg_invoice_value
from invoice_lines join invoices using (invoice_id) join customers using (customer_id)
group by country
order by revenue_per_customer desc nulls last, country nulls first
