with recursive members as (
    select invoice_id, track_id, count(*) over (partition by track_id) as n_baskets
    from invoice_lines semi join tracks using (track_id)
    where invoice_id is not null
    group by invoice_id, track_id
), links as materialized (
    select a.track_id, b.track_id as other
    from members a join members b using (invoice_id)
    where a.track_id != b.track_id
    group by a.track_id, b.track_id, a.n_baskets, b.n_baskets
    having count(*) >= 2 and 5 * count(*) >= a.n_baskets + b.n_baskets - count(*)
), reach(track_id, other) as (
    select track_id, other from links
    union
    select reach.track_id, links.other from reach join links on links.track_id = reach.other
)
select track_id, min(other) as group_id, count(*) as group_size, n_links
from reach join (select track_id, count(*) as n_links from links group by all) using (track_id)
group by all
