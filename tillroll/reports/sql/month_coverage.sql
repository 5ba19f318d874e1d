select lpad(year(invoice_date)::varchar, 4, '0') as year,
       count(distinct month(invoice_date)) as months_with_sales
from invoices
group by all
order by 1 nulls first
