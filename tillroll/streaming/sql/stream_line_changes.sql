with newest as (
    select invoice_line_id, max(change_id) as change_id, count(distinct change_id) as n_changes
    from invoice_line_changes
    group by all
)
select distinct invoice_line_id, change_id as last_change_id, changed_at,
       change_type = 'delete' as is_deleted,
       if(is_deleted, null, invoice_id) as invoice_id, if(is_deleted, null, track_id) as track_id,
       if(is_deleted, null, unit_price) as unit_price, if(is_deleted, null, quantity) as quantity,
       n_changes
from newest join invoice_line_changes using (invoice_line_id, change_id)
