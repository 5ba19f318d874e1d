with sales as (
    select line.unit_price * quantity as earned, invoices.invoice_id, customers.customer_id,
           tracks.track_id, genres.genre_id
    from invoice_lines line
    left join invoices using (invoice_id) left join customers using (customer_id)
    left join tracks using (track_id) left join genres using (genre_id)
)
select (select sum(total) from invoices)::decimal(20, 2) as invoice_total,
       (sum(earned) filter (customer_id is not null))::decimal(20, 2) as by_country,
       (sum(earned) filter (invoice_id is not null))::decimal(20, 2) as by_month,
       (sum(earned) filter (track_id is not null))::decimal(20, 2) as by_product,
       (sum(earned) filter (genre_id is not null))::decimal(20, 2) as by_genre
from sales
