with itemised as (
    select invoice_id, count(*) as n, sum(unit_price * quantity)::decimal(20, 2) as line_revenue
    from invoice_lines
    where invoice_id is not null
    group by all
)
select invoice_id,
       case when invoices.invoice_id is null then 'no_invoice'
            when n is null then 'no_lines'
            when total is null or line_revenue is null then 'unknown'
            when total != line_revenue then 'differs' end as status,
       coalesce(n, 0) as n_lines, total::decimal(20, 2) as invoice_total, line_revenue,
       (coalesce(total, 0) - coalesce(line_revenue, 0))::decimal(20, 2) as difference
from invoices full join itemised using (invoice_id)
where status is not null
