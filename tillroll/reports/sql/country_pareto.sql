with sold as (
    select country, sum(unit_price * quantity)::decimal(20, 2) as revenue,
           sum(revenue) over (order by revenue desc nulls last, country nulls first) as so_far,
           nullif(sum(revenue) over () * 100, 0)::hugeint as whole_cents
    from invoice_lines join invoices using (invoice_id) join customers using (customer_id)
    group by country
)
select country, revenue,
       (((revenue * 10000000)::hugeint // whole_cents)::decimal(30, 0) * 0.001)::decimal(20, 2)
           as share_percent,
       (((so_far * 10000000)::hugeint // whole_cents)::decimal(30, 0) * 0.001)::decimal(20, 2)
           as cumulative_share_percent
from sold
order by revenue desc nulls last, country nulls first
