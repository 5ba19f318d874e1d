with recursive chain(member, boss) as (
    select employee_id, employee_id from employees
    union
    select member, manager.employee_id
    from chain join employees staff on staff.employee_id = boss
    join employees manager on manager.employee_id = staff.reports_to
), depths as (
    select member as boss, if(bool_or(manager.employee_id is null), count(*) - 1, null) as depth
    from chain join employees staff on staff.employee_id = chain.boss
    left join employees manager on manager.employee_id = staff.reports_to
    group by member
), accounts as (
    select support_rep_id as member, count(distinct customer_id) as n_customers,
           sum(unit_price * quantity) as earned
    from customers left join invoices using (customer_id) left join invoice_lines using (invoice_id)
    group by all
)
select boss as employee_id, depth, count(*) as team_size,
       coalesce(sum(n_customers), 0)::bigint as team_customers,
       coalesce(sum(earned) filter (member = boss), 0)::decimal(20, 2) as own_revenue,
       coalesce(sum(earned), 0)::decimal(20, 2) as team_revenue
from chain join depths using (boss) left join accounts using (member)
group by boss, depth
