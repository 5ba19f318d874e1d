with sold as (
    select track_id, coalesce(sum(unit_price * quantity), 0)::decimal(20, 2) as revenue,
           sum(revenue) over (order by revenue desc, track_id) as so_far,
           nullif(sum(revenue) over (), 0) as whole
    from invoice_lines semi join tracks using (track_id)
    group by track_id
)
select track_id, revenue, row_number() over (order by revenue desc, track_id) as row_num,
       rank() over by_revenue as rank_with_gaps, dense_rank() over by_revenue as dense_rank,
       (((so_far * 10000000)::hugeint // (whole * 100)::hugeint)::decimal(30, 0) * 0.001)
           ::decimal(20, 2) as cumulative_share_percent,
       case when 100 * so_far * sign(whole) <= 50 * abs(whole) then 'A'
            when 100 * so_far * sign(whole) <= 80 * abs(whole) then 'B'
            else 'C' end as class
from sold
window by_revenue as (order by revenue desc)
