select unit_price, quantity, count(*) as n_lines,
       sum(unit_price * quantity)::decimal(20, 2) as revenue
from invoice_lines
group by all
order by unit_price nulls first, quantity nulls first
