with sales as (
    select country, track_id, unit_price * quantity as earned
    from invoice_lines join invoices using (invoice_id) join customers using (customer_id)
), chosen as (
    select country
    from sales
    group by country
    qualify row_number() over (order by sum(earned) desc nulls last, country nulls first) <= 3
)
select country,
       row_number() over (
           partition by country
           order by sum(earned) desc nulls last, genre_name nulls first, genre_id
       ) as genre_rank,
       genre_name as genre, sum(earned)::decimal(20, 2) as revenue
from sales join chosen using (country) join tracks using (track_id) join genres using (genre_id)
group by country, genre_id, genre_name
qualify genre_rank <= 3
order by 1, 2
