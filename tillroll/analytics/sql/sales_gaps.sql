with sales_days as (
    select distinct invoice_date::date as day
    from invoices semi join invoice_lines using (invoice_id)
    where invoice_date is not null
), gaps as (
    select day + 1 as gap_start, lead(day) over (order by day) - 1 as gap_end
    from sales_days
    qualify gap_start <= gap_end
)
select gap_start, gap_end, gap_end - gap_start + 1 as n_days, count(invoice_id) as n_invoices
from gaps left join invoices on invoice_date::date between gap_start and gap_end
group by all
order by gap_start
