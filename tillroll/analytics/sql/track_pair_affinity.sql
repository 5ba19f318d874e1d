with members as (
    select invoice_id, track_id, count(*) over (partition by track_id) as n_baskets
    from invoice_lines semi join tracks using (track_id)
    where invoice_id is not null
    group by invoice_id, track_id
)
select a.track_id as track_a, b.track_id as track_b, count(*) as n_together,
       n_together / a.n_baskets as confidence_a_to_b, n_together / b.n_baskets as confidence_b_to_a,
       n_together * (select count(distinct invoice_id) from members) / (a.n_baskets * b.n_baskets)
           as lift
from members a join members b using (invoice_id)
where a.track_id < b.track_id
group by a.track_id, b.track_id, a.n_baskets, b.n_baskets
having n_together >= 3
