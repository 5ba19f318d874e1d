with names as (
    select sum(line.unit_price * quantity) as earned,
           sum(earned) over (order by earned desc nulls last, artist_name) as so_far,
           nullif(sum(earned) over (), 0) as whole
    from invoice_lines line
    join tracks using (track_id) join albums using (album_id) join artists using (artist_id)
    where artist_name is not null
    group by artist_name
)
select case when 100 * so_far * sign(whole) <= 50 * abs(whole) then 'A'
            when 100 * so_far * sign(whole) <= 80 * abs(whole) then 'B'
            else 'C' end as class,
       count(*) as n_artists, sum(earned)::decimal(20, 2) as class_revenue
from names
group by all
order by all
