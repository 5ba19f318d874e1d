select table_name, row_count
from (values
    (1, 'artists', (select count(*) from artists)),
    (2, 'albums', (select count(*) from albums)),
    (3, 'tracks', (select count(*) from tracks)),
    (4, 'genres', (select count(*) from genres)),
    (5, 'media_types', (select count(*) from media_types)),
    (6, 'customers', (select count(*) from customers)),
    (7, 'employees', (select count(*) from employees)),
    (8, 'invoices', (select count(*) from invoices)),
    (9, 'invoice_lines', (select count(*) from invoice_lines))
) sizes(place, table_name, row_count)
order by place
