with sales as (
    select year(invoice_date) as year, country, genre_name as genre, customers.customer_id,
           invoices.invoice_id, quantity, line.unit_price * quantity as earned
    from invoice_lines line
    left join invoices using (invoice_id) left join customers using (customer_id)
    left join tracks using (track_id) left join genres using (genre_id)
)
select ['year_country_genre', 'year_country', 'year_genre', 'year', 'country_genre', 'country',
        'genre', 'total'][grouping(year, country, genre) + 1] as grouped_by,
       year, country, genre, count(distinct customer_id) as n_customers,
       count(distinct invoice_id) as n_invoices, sum(quantity)::bigint as units_sold,
       sum(earned)::decimal(20, 2) as revenue
from sales
group by cube (year, country, genre)
having count(*) > 0
