with filled as (
    select 'artists' as table_name, count(*) as row_count, count(columns(*)) from artists
    union all by name
    select 'albums' as table_name, count(*) as row_count, count(columns(*)) from albums
    union all by name
    select 'tracks' as table_name, count(*) as row_count, count(columns(*)) from tracks
    union all by name
    select 'genres' as table_name, count(*) as row_count, count(columns(*)) from genres
    union all by name
    select 'media_types' as table_name, count(*) as row_count, count(columns(*)) from media_types
    union all by name
    select 'customers' as table_name, count(*) as row_count, count(columns(*)) from customers
    union all by name
    select 'employees' as table_name, count(*) as row_count, count(columns(*)) from employees
    union all by name
    select 'invoices' as table_name, count(*) as row_count, count(columns(*)) from invoices
    union all by name
    select 'invoice_lines' as table_name, count(*) as row_count, count(columns(*))
    from invoice_lines
)
select table_name, column_name, row_count, row_count - n_filled as null_count
from (
    unpivot filled on columns(* exclude (table_name, row_count))
    into name column_name value n_filled
)
