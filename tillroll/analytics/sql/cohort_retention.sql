with sales as (
    select customer_id, invoice_date, coalesce(unit_price * quantity, 0) as earned,
           date_trunc('month', min(invoice_date) over (partition by customer_id)) as cohort
    from invoice_lines join invoices using (invoice_id) join customers using (customer_id)
    where invoice_date is not null
), sizes as (
    select cohort, count(distinct customer_id) as cohort_size from sales group by all
)
select left(cohort::varchar, 7) as cohort_month,
       date_diff('month', cohort, invoice_date) as months_since, cohort_size,
       count(distinct customer_id) as active_customers,
       ((active_customers * 100000 // cohort_size) * 0.001)::decimal(20, 2) as retention_percent,
       sum(earned)::decimal(20, 2) as revenue,
       (((sum(revenue) over (partition by cohort order by months_since) * 1000)::hugeint
           // cohort_size)::decimal(30, 0) * 0.001)::decimal(20, 2) as cumulative_per_customer
from sales join sizes using (cohort)
group by cohort, months_since, cohort_size
