select invoice_line_id,
       invoices.invoice_id is null as no_invoice,
       tracks.track_id is null as no_track,
       line.unit_price is null or quantity is null as no_amount,
       coalesce(line.unit_price != tracks.unit_price, false) as price_mismatch,
       line.invoice_id is not null and 1 < row_number() over (
           partition by line.invoice_id, line.track_id, line.unit_price, quantity
           order by invoice_line_id
       ) as repeated
from invoice_lines line left join invoices using (invoice_id) left join tracks using (track_id)
qualify no_invoice or no_track or no_amount or price_mismatch or repeated
