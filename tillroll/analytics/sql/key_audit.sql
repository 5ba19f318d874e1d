with ids as (
    select 'artists' as table_name, 'artist_id' as column_name, artist_id as value from artists
    union all select 'albums', 'album_id', album_id from albums
    union all select 'tracks', 'track_id', track_id from tracks
    union all select 'genres', 'genre_id', genre_id from genres
    union all select 'media_types', 'media_type_id', media_type_id from media_types
    union all select 'customers', 'customer_id', customer_id from customers
    union all select 'employees', 'employee_id', employee_id from employees
    union all select 'invoices', 'invoice_id', invoice_id from invoices
    union all select 'invoice_lines', 'invoice_line_id', invoice_line_id from invoice_lines
), cells as (
    from ids
    union all select 'albums', 'artist_id', artist_id from albums
    union all select 'tracks', 'album_id', album_id from tracks
    union all select 'tracks', 'media_type_id', media_type_id from tracks
    union all select 'tracks', 'genre_id', genre_id from tracks
    union all select 'customers', 'support_rep_id', support_rep_id from customers
    union all select 'employees', 'reports_to', reports_to from employees
    union all select 'invoices', 'customer_id', customer_id from invoices
    union all select 'invoice_lines', 'invoice_id', invoice_id from invoice_lines
    union all select 'invoice_lines', 'track_id', track_id from invoice_lines
), keys(table_name, column_name, refers_to) as (values
    ('artists', 'artist_id', null), ('albums', 'album_id', null), ('tracks', 'track_id', null),
    ('genres', 'genre_id', null), ('media_types', 'media_type_id', null),
    ('customers', 'customer_id', null), ('employees', 'employee_id', null),
    ('invoices', 'invoice_id', null), ('invoice_lines', 'invoice_line_id', null),
    ('albums', 'artist_id', 'artists'), ('tracks', 'album_id', 'albums'),
    ('tracks', 'media_type_id', 'media_types'), ('tracks', 'genre_id', 'genres'),
    ('customers', 'support_rep_id', 'employees'), ('employees', 'reports_to', 'employees'),
    ('invoices', 'customer_id', 'customers'), ('invoice_lines', 'invoice_id', 'invoices'),
    ('invoice_lines', 'track_id', 'tracks')
)
select table_name, column_name, refers_to, count(cells.table_name) as n_rows,
       n_rows - count(value) as n_null,
       count(value) - if(refers_to is null, count(distinct value), count(known)) as n_broken
from keys left join cells using (table_name, column_name)
left join (select distinct table_name as refers_to, value, true as known from ids)
    using (refers_to, value)
group by table_name, column_name, refers_to
