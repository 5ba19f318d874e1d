with placed as (
    select country, date_trunc('month', invoice_date) as month, track_id, track_name,
           sum(quantity)::bigint as units_sold,
           sum(line.unit_price * quantity)::decimal(20, 2) as revenue,
           row_number() over (
               partition by country, month
               order by revenue desc nulls last, units_sold desc nulls last,
                        track_name nulls first, track_id
           ) as chart_position
    from invoice_lines line
    join invoices using (invoice_id) join customers using (customer_id) join tracks using (track_id)
    where invoice_date is not null
    group by country, month, track_id, track_name
)
select this.country, left(this.month::varchar, 7) as year_month, this.chart_position, this.track_id,
       this.track_name, this.units_sold, this.revenue, prior.chart_position as previous_position
from placed this
left join placed prior on prior.country is not distinct from this.country
    and prior.track_id = this.track_id and prior.month = this.month - interval 1 month
where this.chart_position <= 10
