with newest as (
    select distinct on (invoice_line_id) * from invoice_line_changes order by change_id desc
), merged as (
    select invoice_id, unit_price, quantity from newest where change_type != 'delete'
    union all
    select invoice_id, unit_price, quantity
    from invoice_lines anti join newest using (invoice_line_id)
), restated as (
    select left(invoice_date::varchar, 7) as year_month, count(distinct invoice_id) as n_invoices,
           sum(quantity)::bigint as units_sold,
           sum(unit_price * quantity)::decimal(20, 2) as revenue
    from merged join invoices using (invoice_id)
    group by all
), original as (
    select left(invoice_date::varchar, 7) as year_month, sum(unit_price * quantity) as revenue
    from invoice_lines join invoices using (invoice_id)
    group by all
)
select restated.*,
       (coalesce(restated.revenue, 0) - coalesce(original.revenue, 0))::decimal(20, 2)
           as revenue_change
from restated left join original on restated.year_month is not distinct from original.year_month
order by 1 nulls first
