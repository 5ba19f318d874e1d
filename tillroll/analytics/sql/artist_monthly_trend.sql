with sales as (
    select artist_id, date_trunc('month', invoice_date) as month,
           sum(line.unit_price * quantity) as earned
    from invoice_lines line join invoices using (invoice_id)
    join tracks using (track_id) join albums using (album_id) join artists using (artist_id)
    where invoice_date is not null
    group by all
), calendar as (
    select artist_id, unnest(generate_series(min(month), max(month), interval 1 month)) as month
    from sales
    group by artist_id
), filled as (
    select artist_id, month, coalesce(earned, 0)::decimal(20, 2) as revenue
    from calendar left join sales using (artist_id, month)
)
select artist_id, left(month::varchar, 7) as year_month, revenue,
       ((((revenue - lag(revenue) over series) * 10000000)::hugeint
           // nullif(lag(revenue) over series * 100, 0)::hugeint)::decimal(30, 0) * 0.001)
           ::decimal(20, 2) as mom_growth_percent,
       (((sum(revenue) over recent * 1000)::hugeint // count(*) over recent)::decimal(30, 0)
           * 0.001)::decimal(20, 2) as moving_avg_3m,
       (sum(revenue) over series)::decimal(20, 2) as cumulative_revenue
from filled
window series as (partition by artist_id order by month),
       recent as (partition by artist_id order by month rows 2 preceding)
