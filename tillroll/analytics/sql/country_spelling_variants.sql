with spellings as (
    select country, trim(regexp_replace(lower(country), '[ \t\r\n]+', ' ', 'g'), ' ') as plain_name,
           count(distinct customer_id) as n_customers,
           sum(unit_price * quantity)::decimal(20, 2) as revenue
    from customers left join invoices using (customer_id) left join invoice_lines using (invoice_id)
    group by all
)
select country,
       first(country) over (partition by plain_name order by n_customers desc, country)
           as suggested_country,
       n_customers, revenue
from spellings
qualify count(*) over (partition by plain_name) > 1
