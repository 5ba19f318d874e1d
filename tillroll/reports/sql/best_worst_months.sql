with months as (
    select year(invoice_date) as year, left(invoice_date::varchar, 7) as year_month,
           sum(unit_price * quantity)::decimal(20, 2) as revenue
    from invoice_lines join invoices using (invoice_id)
    group by all
)
(select distinct on (year) *, 'best month' as label
 from months order by revenue desc nulls last, year_month)
union all
(select distinct on (year) *, 'worst month'
 from months order by revenue nulls first, year_month)
order by year nulls first, label
