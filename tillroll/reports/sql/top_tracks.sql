with sold as (
    select track_id, sum(quantity)::bigint as units_sold,
           sum(unit_price * quantity)::decimal(20, 2) as revenue
    from invoice_lines
    group by all
)
select dense_rank() over (order by revenue desc nulls last) as revenue_rank,
       track_id, track_name, artist_name, units_sold, revenue
from sold join tracks using (track_id)
left join albums using (album_id) left join artists using (artist_id)
order by revenue_rank, units_sold desc nulls last, track_name nulls first, track_id
limit 10
