with sorted as (
    select 'artists' as table_name, * from (unpivot (
        select [{'value': entry.key::varchar, 'n': entry.value::bigint}
                for entry in list_sort(coalesce(map_entries(histogram(columns(*))), []))] as '\0'
        from artists) on columns(*) into name column_name value counts)
    union all
    select 'albums' as table_name, * from (unpivot (
        select [{'value': entry.key::varchar, 'n': entry.value::bigint}
                for entry in list_sort(coalesce(map_entries(histogram(columns(*))), []))] as '\0'
        from albums) on columns(*) into name column_name value counts)
    union all
    select 'tracks' as table_name, * from (unpivot (
        select [{'value': entry.key::varchar, 'n': entry.value::bigint}
                for entry in list_sort(coalesce(map_entries(histogram(columns(*))), []))] as '\0'
        from tracks) on columns(*) into name column_name value counts)
    union all
    select 'genres' as table_name, * from (unpivot (
        select [{'value': entry.key::varchar, 'n': entry.value::bigint}
                for entry in list_sort(coalesce(map_entries(histogram(columns(*))), []))] as '\0'
        from genres) on columns(*) into name column_name value counts)
    union all
    select 'media_types' as table_name, * from (unpivot (
        select [{'value': entry.key::varchar, 'n': entry.value::bigint}
                for entry in list_sort(coalesce(map_entries(histogram(columns(*))), []))] as '\0'
        from media_types) on columns(*) into name column_name value counts)
    union all
    select 'customers' as table_name, * from (unpivot (
        select [{'value': entry.key::varchar, 'n': entry.value::bigint}
                for entry in list_sort(coalesce(map_entries(histogram(columns(*))), []))] as '\0'
        from customers) on columns(*) into name column_name value counts)
    union all
    select 'employees' as table_name, * from (unpivot (
        select [{'value': entry.key::varchar, 'n': entry.value::bigint}
                for entry in list_sort(coalesce(map_entries(histogram(columns(*))), []))] as '\0'
        from employees) on columns(*) into name column_name value counts)
    union all
    select 'invoices' as table_name, * from (unpivot (
        select [{'value': entry.key::varchar, 'n': entry.value::bigint}
                for entry in list_sort(coalesce(map_entries(histogram(columns(*))), []))] as '\0'
        from invoices) on columns(*) into name column_name value counts)
    union all
    select 'invoice_lines' as table_name, * from (unpivot (
        select [{'value': entry.key::varchar, 'n': entry.value::bigint}
                for entry in list_sort(coalesce(map_entries(histogram(columns(*))), []))] as '\0'
        from invoice_lines) on columns(*) into name column_name value counts)
),
texts as (
    select table_name, column_name, [c.n for c in counts] as ns,
           [if(column_name = 'invoice_date', split_part(c.value, '.', 1), c.value) for c in counts] as vs
    from sorted
)
select table_name, column_name, len(vs) as n_distinct, vs[1] as min_value, vs[-1] as max_value,
       vs[list_position(ns, list_max(ns))] as top_value, coalesce(list_max(ns), 0) as top_count
from texts
