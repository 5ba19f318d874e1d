with sold as (
    select track_id, sum(unit_price * quantity)::decimal(20, 2) as revenue
    from invoice_lines
    group by all
)
select track_name, artist_name, revenue,
       row_number() over (order by revenue desc nulls last, track_name nulls first, track_id)
           as row_num,
       rank() over by_revenue as rank_with_gaps, dense_rank() over by_revenue as dense_rank
from sold join tracks using (track_id)
left join albums using (album_id) left join artists using (artist_id)
window by_revenue as (order by revenue desc nulls last)
qualify row_num <= 15
order by row_num
