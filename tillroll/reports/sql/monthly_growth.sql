with months as (
    select left(invoice_date::varchar, 7) as year_month,
           sum(unit_price * quantity)::decimal(20, 2) as revenue,
           row_number() over (order by year_month nulls first) as place
    from invoice_lines join invoices using (invoice_id)
    group by year_month
)
select this.year_month, this.revenue, prior.revenue as previous_month_revenue,
       (this.revenue - prior.revenue)::decimal(20, 2) as change_amount,
       (((change_amount * 10000000)::hugeint // nullif(prior.revenue * 100, 0)::hugeint)
           ::decimal(30, 0) * 0.001)::decimal(20, 2) as mom_growth_percent
from months this left join months prior on prior.place = this.place - 1
order by this.place
