select count(*) filter (line.unit_price != tracks.unit_price) as invoice_lines_price_mismatch,
       (select count(*) from invoices anti join invoice_lines using (invoice_id))
           as invoices_without_lines,
       (select count(*) from customers anti join invoices using (customer_id))
           as customers_without_invoices,
       (select count(*) from (from tracks qualify row_number() over (partition by track_name) = 2))
           as duplicate_track_names
from invoice_lines line join tracks using (track_id)
