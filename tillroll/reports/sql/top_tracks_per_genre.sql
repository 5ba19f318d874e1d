with sold as (
    select track_id, sum(quantity)::bigint as units_sold,
           sum(unit_price * quantity)::decimal(20, 2) as revenue
    from invoice_lines
    group by all
)
select genre_name as genre,
       row_number() over (
           partition by genre_name
           order by revenue desc nulls last, units_sold desc nulls last,
                    track_name nulls first, track_id
       ) as genre_rank,
       track_name, artist_name, units_sold, revenue
from sold join tracks using (track_id) join genres using (genre_id)
left join albums using (album_id) left join artists using (artist_id)
where genre_name is not null
qualify genre_rank <= 3
order by 1, 2
