select count(*) - count(album_id) as tracks_without_album,
       count(*) - count(genre_id) as tracks_without_genre,
       (select count(*) - count(country) from customers) as customers_without_country,
       (select count(*) from invoice_lines anti join tracks using (track_id))
           as orphan_invoice_lines
from tracks
