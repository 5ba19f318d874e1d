select distinct on (year)
       year(invoice_date) as year, artist_name,
       sum(line.unit_price * quantity)::decimal(20, 2) as revenue
from invoice_lines line join invoices using (invoice_id)
join tracks using (track_id) join albums using (album_id) join artists using (artist_id)
group by year, artist_id, artist_name
order by year nulls first, revenue desc nulls last, artist_name nulls first, artist_id
