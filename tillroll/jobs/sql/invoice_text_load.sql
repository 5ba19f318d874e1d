with fields as (
    select upload_id, [trim(field, ' ') for field in string_split(csv_line, ',')] as field
    from invoice_uploads
), checked as (
    select *,
           case when field is null or len(field) != 4 then 'bad_shape'
                when not regexp_full_match(field[1], '[0-9]{1,18}')
                  or not regexp_full_match(field[2], '[0-9]{0,18}') then 'bad_id'
                when field[3] != '' and not (
                    regexp_full_match(field[3], '\d{4}-\d\d-\d\d([ T]\d\d:[0-5]\d:[0-5]\d)?')
                    and field[3] >= '0001' and field[3][12:13] < '24'
                    and try_cast(field[3] as timestamp) is not null
                ) then 'bad_date'
                when not regexp_full_match(field[4], '(-?\d{1,10}(\.\d\d?)?)?') then 'bad_total'
           end as fault
    from fields
), good as (
    select upload_id, try_cast(field[1] as bigint) as invoice_id,
           try_cast(field[2] as bigint) as customer_id,
           try_cast(field[3] as timestamp) as invoice_date,
           try_cast(field[4] as decimal(12, 2)) as total
    from checked
    where fault is null
)
select upload_id,
       if(upload_id = max(upload_id) over (partition by invoice_id), 'loaded', 'superseded')
           as status,
       invoice_id, customer_id, invoice_date, total
from good
union all by name
select upload_id, fault as status from checked where fault is not null
