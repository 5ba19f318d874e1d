with sales as (
    select genre_id,
           sum(if(quantity > 0, quantity * coalesce(tracks.unit_price, line.unit_price), 0))
               as listed,
           sum(if(quantity > 0, quantity * line.unit_price, 0)) as gross,
           sum(quantity * line.unit_price) as net
    from invoice_lines line join tracks using (track_id)
    where line.unit_price * quantity is not null
    group by all
)
select genre_id, genre_name as genre, listed::decimal(20, 2) as list_revenue,
       (listed - gross)::decimal(20, 2) as discounts, (gross - net)::decimal(20, 2) as refunds,
       net::decimal(20, 2) as revenue,
       (((refunds * 10000000)::hugeint // nullif(gross * 100, 0)::hugeint)::decimal(30, 0) * 0.001)
           ::decimal(20, 2) as refund_percent
from sales join genres using (genre_id)
