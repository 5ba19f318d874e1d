with events as (
    select * from invoice_lines union all by name select distinct * from invoice_line_changes
),
timed as (
    select *, max(changed_at) over (in_order rows unbounded preceding) as valid_from
    from events
    window in_order as (partition by invoice_line_id order by change_id nulls first)
),
ended as (
    select *, lead(valid_from) over (partition by invoice_line_id order by change_id nulls first)
        as valid_to
    from timed
)
select invoice_line_id,
       row_number() over (partition by invoice_line_id order by change_id nulls first) as version_no,
       change_id, invoice_id, track_id, unit_price, quantity, valid_from, valid_to
from ended
where change_type is distinct from 'delete'
