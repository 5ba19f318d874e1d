with dated as (
    select * from invoices where customer_id is not null and invoice_date is not null
), starts as (
    select customer_id, invoice_date as session_start
    from dated
    window history as (partition by customer_id order by invoice_date)
    qualify coalesce(invoice_date > lag(invoice_date) over history + interval 30 minute, true)
)
select dated.customer_id, session_start, max(invoice_date) as session_end, count(*) as n_invoices,
       sum(total)::decimal(20, 2) as billed
from dated
asof join starts on dated.customer_id = starts.customer_id and invoice_date >= session_start
group by all
