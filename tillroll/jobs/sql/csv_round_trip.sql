with sold as (
    select track_id, sum(quantity)::bigint as units_sold,
           sum(unit_price * quantity)::decimal(20, 2) as revenue
    from invoice_lines
    group by all
)
select track_id, nullif(track_name, '') as track_name, nullif(artist_name, '') as artist_name,
       nullif(genre_name, '') as genre, units_sold, revenue
from sold join tracks using (track_id)
left join albums using (album_id) left join artists using (artist_id)
left join genres using (genre_id)
