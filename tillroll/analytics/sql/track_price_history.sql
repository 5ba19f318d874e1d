with sales as (
    select track_id, unit_price, invoice_date,
           row_number() over (partition by track_id order by invoice_date, invoice_line_id)
               as place,
           row_number() over (
               partition by track_id, unit_price order by invoice_date, invoice_line_id
           ) as place_at_price
    from invoice_lines join invoices using (invoice_id)
    where track_id is not null and unit_price is not null and invoice_date is not null
)
select track_id, row_number() over history as period_no, unit_price,
       lag(unit_price) over history as previous_price, min(invoice_date) as first_sold,
       max(invoice_date) as last_sold, count(*) as n_lines
from sales
group by track_id, unit_price, place - place_at_price
window history as (partition by track_id order by min(place))
