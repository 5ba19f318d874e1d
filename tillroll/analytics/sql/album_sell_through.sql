with sizes as (
    select album_id, count(track_id) as n_tracks
    from albums left join tracks using (album_id)
    group by all
), sales as (
    select album_id, track_id, invoice_id, line.unit_price * quantity as earned,
           count(distinct track_id) over (partition by album_id, invoice_id) as tracks_bought
    from invoice_lines line join tracks using (track_id)
)
select album_id, n_tracks, count(distinct track_id) as tracks_sold,
       ((tracks_sold * 100000 // nullif(n_tracks, 0)) * 0.001)::decimal(20, 2) as sold_percent,
       count(distinct invoice_id) as n_invoices,
       count(distinct invoice_id) filter (n_tracks > 1 and tracks_bought = n_tracks)
           as whole_album_invoices,
       coalesce(sum(earned), 0)::decimal(20, 2) as revenue
from sizes left join sales using (album_id)
group by album_id, n_tracks
