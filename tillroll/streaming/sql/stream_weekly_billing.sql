select country, window_start, count(*) as n_invoices, sum(total)::decimal(20, 2) as billed
from (
    select country, total, invoice_date::date - unnest(range(7))::int as window_start
    from invoices join customers using (customer_id)
    where invoice_date is not null
)
group by all
