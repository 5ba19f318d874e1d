select genre_name as genre, artist_name, sum(line.unit_price * quantity)::decimal(20, 2) as revenue,
       rank() over (partition by genre_name order by revenue desc nulls last) as artist_rank
from invoice_lines line join tracks using (track_id) join genres using (genre_id)
join albums using (album_id) join artists using (artist_id)
where genre_name is not null and artist_name is not null
group by genre_name, artist_name
qualify artist_rank <= 2
order by 1, 4, 2
