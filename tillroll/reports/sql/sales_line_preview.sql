select invoice_id, invoice_date, country, track_name, album_title, artist_name,
       genre_name as genre, line.unit_price, quantity
from invoice_lines line
join invoices using (invoice_id) join customers using (customer_id) join tracks using (track_id)
left join albums using (album_id) left join artists using (artist_id)
left join genres using (genre_id)
order by invoice_line_id
limit 10
