with sales as (
    select country, customer_id, invoice_id, invoice_date::date as day,
           coalesce(sum(unit_price * quantity), 0) as earned
    from invoice_lines join invoices using (invoice_id) join customers using (customer_id)
    where invoice_date is not null
    group by all
)
select country, sales_day, count(distinct customer_id) as active_customers,
       count(*) as n_invoices, sum(earned)::decimal(20, 2) as revenue
from (select *, day + unnest(range(30))::int as sales_day from sales)
where sales_day <= (select max(day) from sales)
group by all
