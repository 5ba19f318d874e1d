select case when invoices.invoice_id is null then 'no_invoice'
            when customers.customer_id is null then 'no_customer'
            else 'complete' end as buyer_link,
       case when tracks.track_id is null then 'no_track'
            when genres.genre_id is null then 'no_genre'
            else 'complete' end as catalog_link,
       count(*) as n_lines, sum(line.unit_price * quantity)::decimal(20, 2) as revenue
from invoice_lines line
left join invoices using (invoice_id) left join customers using (customer_id)
left join tracks using (track_id) left join genres using (genre_id)
group by all
