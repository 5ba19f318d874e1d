with refs(table_name, id) as (
    select 'invoices', invoice_id from invoice_lines anti join invoices using (invoice_id)
    union all select 'tracks', track_id from invoice_lines anti join tracks using (track_id)
    union all select 'customers', customer_id from invoices anti join customers using (customer_id)
    union all select 'albums', album_id from tracks anti join albums using (album_id)
    union all select 'genres', genre_id from tracks anti join genres using (genre_id)
    union all select 'media_types', media_type_id
        from tracks anti join media_types using (media_type_id)
    union all select 'artists', artist_id from albums anti join artists using (artist_id)
),
referrers(table_name, referrer) as (
    values ('invoices', 'invoice_lines'), ('tracks', 'invoice_lines'), ('customers', 'invoices'),
           ('albums', 'tracks'), ('genres', 'tracks'), ('media_types', 'tracks'), ('artists', 'albums')
),
placeholders as (select * from refs union select table_name, null from referrers),
-- Every placeholder refers to the catch-all rows of the tables above it.
counted as (
    select table_name, id, count(*) as n_references
    from (
        select * from refs
        union all
        select referrers.table_name, null
        from referrers join placeholders on placeholders.table_name = referrer
    )
    group by all
),
routes as (
    select unnest(['invoices', 'tracks', 'customers', 'albums', 'genres', 'media_types', 'artists'])
               as table_name,
           unnest([invoice_id, track_id, customer_id, album_id, genre_id, media_type_id, artist_id])
               as id,
           invoice_lines.unit_price * quantity as earned
    from invoice_lines left join invoices using (invoice_id)
    left join tracks using (track_id) left join albums using (album_id)
),
sales as (select table_name, id, count(*) as n_lines, sum(earned) as earned from routes group by all)
select p.table_name, p.id as missing_id, coalesce(n_references, 0) as n_references,
       coalesce(n_lines, 0) as n_lines, coalesce(earned, 0)::decimal(20, 2) as revenue
from placeholders p
left join counted c on c.table_name = p.table_name and c.id is not distinct from p.id
left join sales s on s.table_name = p.table_name and s.id is not distinct from p.id
