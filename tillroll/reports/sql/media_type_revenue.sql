select media_type_name as media_type, sum(quantity)::bigint as units_sold,
       sum(line.unit_price * quantity)::decimal(20, 2) as revenue
from invoice_lines line join tracks using (track_id) join media_types using (media_type_id)
group by media_type_id, media_type_name
order by revenue desc nulls last, media_type_id
