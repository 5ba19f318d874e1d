select sum(earned)::decimal(20, 2) as line_revenue, sum(total)::decimal(20, 2) as invoice_revenue
from (
    select unit_price::decimal(20, 2) * quantity as earned from invoice_lines
    union all by name
    select total from invoices
)
