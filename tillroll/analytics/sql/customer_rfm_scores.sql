with buyers as (
    select customer_id, max(invoice_date::date) as last_day,
           count(distinct invoice_id) as n_invoices,
           coalesce(sum(unit_price * quantity), 0)::decimal(20, 2) as revenue,
           count(*) over () as n_buyers
    from invoice_lines join invoices using (invoice_id) join customers using (customer_id)
    where invoice_date is not null
    group by customer_id
)
select customer_id, max(last_day) over () - last_day as recency_days, n_invoices, revenue,
       1 + 5 * (rank() over (order by last_day) - 1) // n_buyers as recency_score,
       1 + 5 * (rank() over (order by n_invoices) - 1) // n_buyers as frequency_score,
       1 + 5 * (rank() over (order by revenue) - 1) // n_buyers as monetary_score
from buyers
