with sold as (
    select [track_id] as track, year(invoice_date) as year, sum(quantity) as units,
           coalesce(sum(unit_price * quantity), 0) as earned
    from invoice_lines join invoices using (invoice_id)
    where invoice_date is not null
    group by all
), paired as (
    select year, coalesce(this.earned, 0) as amount, coalesce(prior.earned, 0) as earlier,
           if(track[1] is not null and this.units > 0 and prior.units > 0,
              ((this.units - prior.units) * (earlier * 100)::hugeint // nullif(prior.units, 0))
                  ::decimal(30, 0) * 0.01,
              null) as volume
    from sold this full join (select * replace (year + 1 as year) from sold) prior
        using (track, year)
)
select year, coalesce(sum(earlier), 0)::decimal(20, 2) as previous_revenue,
       coalesce(sum(volume), 0)::decimal(20, 2) as volume_effect,
       coalesce(sum(amount - earlier - volume), 0)::decimal(20, 2) as price_effect,
       coalesce(sum(amount - earlier) filter (volume is null), 0)::decimal(20, 2) as range_effect,
       coalesce(sum(amount), 0)::decimal(20, 2) as revenue
from (select unnest(generate_series(min(year) + 1, max(year))) as year from sold)
left join paired using (year)
group by year
order by year
