with named as (
    select track_id, artist_id,
           trim(regexp_replace(lower(track_name), '[ \t\r\n]+', ' ', 'g'), ' ') as plain_name,
           (select sum(line.unit_price * quantity) from invoice_lines line
            where line.track_id = tracks.track_id) as earned
    from tracks join albums using (album_id) join artists using (artist_id)
)
select track_id, artist_id, min(track_id) over copies as first_track_id,
       count(*) over copies as group_size,
       coalesce(sum(earned) over copies, 0)::decimal(20, 2) as group_revenue
from named
where plain_name != ''
window copies as (partition by artist_id, plain_name)
qualify group_size > 1
