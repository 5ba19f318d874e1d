select track_id, track_name, genre_name as genre
from tracks anti join invoice_lines using (track_id) left join genres using (genre_id)
order by genre nulls first, track_name nulls first, track_id
limit 20
