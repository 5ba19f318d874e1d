with sold as (
    select album_id, sum(quantity)::bigint as units_sold,
           count(distinct track_id) as distinct_tracks_sold,
           sum(line.unit_price * quantity)::decimal(20, 2) as revenue
    from invoice_lines line join tracks using (track_id)
    group by all
)
select album_id, album_title, artist_name, units_sold, distinct_tracks_sold, revenue
from sold join albums using (album_id) join artists using (artist_id)
order by revenue desc nulls last, album_id
limit 10
