select artist_id, artist_name, sum(quantity)::bigint as units_sold,
       sum(line.unit_price * quantity)::decimal(20, 2) as revenue
from invoice_lines line
join tracks using (track_id) join albums using (album_id) join artists using (artist_id)
group by all
order by revenue desc nulls last, artist_id
limit 10
