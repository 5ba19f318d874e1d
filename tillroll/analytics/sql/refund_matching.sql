with lines as (select * from invoice_lines left join invoices using (invoice_id))
select refund.invoice_line_id, refund.customer_id, refund.track_id,
       refund.invoice_date as refunded_at,
       purchase.invoice_line_id as purchase_line_id, purchase.invoice_date as purchased_at,
       refund.invoice_date::date - purchase.invoice_date::date as days_after,
       (refund.unit_price - purchase.unit_price)::decimal(20, 2) as price_difference
from (from lines where quantity < 0) refund
left join (from lines where quantity > 0) purchase
    on purchase.customer_id = refund.customer_id and purchase.track_id = refund.track_id
    and purchase.invoice_date <= refund.invoice_date
qualify row_number() over (
    partition by refund.invoice_line_id order by purchased_at desc, purchase_line_id desc
) = 1
