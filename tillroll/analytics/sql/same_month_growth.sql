with sales as (
    select date_trunc('month', invoice_date) as month, sum(unit_price * quantity) as earned
    from invoice_lines join invoices using (invoice_id)
    group by all
), months as (
    select month, coalesce(earned, 0)::decimal(20, 2) as revenue,
           (sum(revenue) over (partition by year(month) order by month))::decimal(20, 2) as so_far
    from (
        select unnest(generate_series(min(month), max(month), interval 1 month)) as month from sales
    ) left join sales using (month)
)
select left(this.month::varchar, 7) as year_month, this.revenue,
       ((((this.revenue - prior.revenue) * 10000000)::hugeint
           // nullif(prior.revenue * 100, 0)::hugeint)::decimal(30, 0) * 0.001)::decimal(20, 2)
           as yoy_growth_percent,
       this.so_far as year_to_date,
       ((((this.so_far - prior.so_far) * 10000000)::hugeint
           // nullif(prior.so_far * 100, 0)::hugeint)::decimal(30, 0) * 0.001)::decimal(20, 2)
           as ytd_growth_percent
from months this left join months prior on prior.month = this.month - interval 1 year
order by year_month
