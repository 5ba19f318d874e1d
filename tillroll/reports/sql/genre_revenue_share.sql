with sold as (
    select genre_id, sum(quantity)::bigint as units_sold,
           sum(line.unit_price * quantity)::decimal(20, 2) as revenue,
           (select sum(unit_price * quantity) from invoice_lines) as whole
    from invoice_lines line join tracks using (track_id)
    group by genre_id
)
select genre_name as genre, units_sold, revenue,
       (((revenue * 10000000)::hugeint // nullif(whole * 100, 0)::hugeint)::decimal(30, 0)
           * 0.001)::decimal(20, 2) as revenue_share_percent
from sold join genres using (genre_id)
order by revenue desc nulls last, genre_id
