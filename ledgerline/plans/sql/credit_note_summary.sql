-- Credit notes per year and reason.
SELECT CAST(year(invoice_date) AS INTEGER) AS year, credit_note_reason, count(*) AS credit_notes, count(DISTINCT customer_id) AS customers
FROM invoices WHERE is_credit_note GROUP BY 1, 2
