with newest as (
    select distinct on (invoice_line_id) * from invoice_line_changes order by change_id desc
)
select invoice_line_id, invoice_id, track_id, unit_price, quantity, change_id as last_change_id
from newest
where change_type != 'delete'
union all by name
select * from invoice_lines anti join newest using (invoice_line_id)
