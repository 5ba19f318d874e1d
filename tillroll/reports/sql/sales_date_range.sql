select count(invoice_id) as total_invoices, min(invoice_date) as first_invoice,
       max(invoice_date) as last_invoice
from invoices
