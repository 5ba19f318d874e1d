-- The store's sales regions and the countries in each.
with regions(region_name, members) as (values
    ('North America', ['USA', 'Canada']),
    ('South America', ['Brazil', 'Argentina', 'Chile']),
    ('Asia-Pacific', ['Australia', 'India']),
    ('Europe', ['Austria', 'Belgium', 'Czech Republic', 'Denmark', 'Finland', 'France', 'Germany',
                'Hungary', 'Ireland', 'Italy', 'Netherlands', 'Norway', 'Poland', 'Portugal',
                'Spain', 'Sweden', 'United Kingdom'])
)
select coalesce(region_name, 'Unmapped') as region, count(distinct customer_id) as n_customers,
       count(distinct invoice_id) as n_invoices,
       sum(unit_price * quantity)::decimal(20, 2) as revenue
from invoice_lines join invoices using (invoice_id) join customers using (customer_id)
left join (select region_name, unnest(members) as country from regions) using (country)
group by all
order by revenue desc nulls last, region
