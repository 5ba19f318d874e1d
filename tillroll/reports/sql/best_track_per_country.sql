select country, track_name, sum(quantity)::bigint as units_sold,
       sum(line.unit_price * quantity)::decimal(20, 2) as revenue
from invoice_lines line
join invoices using (invoice_id) join customers using (customer_id) join tracks using (track_id)
group by country, track_id, track_name
qualify 1 = row_number() over (
    partition by country
    order by revenue desc nulls last, units_sold desc nulls last, track_name nulls first, track_id
)
order by revenue desc nulls last, country nulls first
