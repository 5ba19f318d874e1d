select count(*) as tracks_in_catalog,
       (select count(*) from tracks semi join invoice_lines using (track_id)) as tracks_sold,
       (select count(*) from tracks anti join invoice_lines using (track_id)) as tracks_never_sold
from tracks
