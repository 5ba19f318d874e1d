with sales as (
    select [country] as market, invoice_date::date as sales_day,
           sum(unit_price * quantity) as earned
    from invoice_lines join invoices using (invoice_id) join customers using (customer_id)
    where invoice_date is not null
    group by all
), calendar as (
    select market,
           unnest(generate_series(
               min(sales_day), (select max(sales_day) from sales), interval 1 day
           ))::date as sales_day
    from sales
    group by market
), filled as (
    select market, sales_day, coalesce(earned, 0)::decimal(20, 2) as revenue
    from calendar left join sales using (market, sales_day)
)
select market[1] as country, sales_day, revenue,
       (((sum(revenue) over baseline * 1000)::hugeint // 28)::decimal(30, 0) * 0.001)
           ::decimal(20, 2) as baseline_revenue,
       (revenue - avg(revenue) over baseline) / stddev_samp(revenue) over baseline as z_score
from filled
window baseline as (
    partition by market order by sales_day rows between 28 preceding and 1 preceding
)
qualify count(*) over baseline = 28 and min(revenue) over baseline < max(revenue) over baseline
    and abs(z_score) > 3
