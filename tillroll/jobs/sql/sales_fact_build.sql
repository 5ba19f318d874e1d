select invoice_line_id, invoice_id, invoice_date, left(invoice_date::varchar, 7) as year_month,
       customer_id, country, track_id, track_name, album_title, artist_name, genre_name as genre,
       line.unit_price, quantity, (line.unit_price * quantity)::decimal(20, 2) as revenue
from invoice_lines line
left join invoices using (invoice_id) left join customers using (customer_id)
left join tracks using (track_id) left join albums using (album_id)
left join artists using (artist_id) left join genres using (genre_id)
