with spent as (
    select customer_id, year(invoice_date) as year,
           coalesce(sum(unit_price * quantity), 0) as amount
    from invoice_lines join invoices using (invoice_id) join customers using (customer_id)
    where invoice_date is not null
    group by all
), paired as (
    select year, amount, earlier
    from spent full join (select customer_id, year + 1 as year, amount as earlier from spent)
        using (customer_id, year)
)
select year, coalesce(sum(earlier), 0)::decimal(20, 2) as previous_revenue,
       coalesce(sum(amount) filter (earlier is null), 0)::decimal(20, 2) as gained,
       coalesce(sum(-earlier) filter (amount is null), 0)::decimal(20, 2) as lost,
       coalesce(sum(amount - earlier) filter (amount > earlier), 0)::decimal(20, 2) as grown,
       coalesce(sum(amount - earlier) filter (amount < earlier), 0)::decimal(20, 2) as shrunk,
       coalesce(sum(amount), 0)::decimal(20, 2) as revenue
from (select unnest(generate_series(min(year) + 1, max(year))) as year from spent)
left join paired using (year)
group by year
order by year
