with years as (
    select year(invoice_date) as year, sum(unit_price * quantity)::decimal(20, 2) as revenue,
           count(distinct invoice_id) as n_invoices,
           row_number() over (order by year nulls first) as place
    from invoice_lines join invoices using (invoice_id)
    group by year
)
select this.year, this.revenue, this.n_invoices,
       ((((this.revenue - prior.revenue) * 10000000)::hugeint
           // nullif(prior.revenue * 100, 0)::hugeint)::decimal(30, 0) * 0.001)::decimal(20, 2)
           as yoy_growth_percent
from years this left join years prior on prior.place = this.place - 1
order by this.place
