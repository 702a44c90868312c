WITH l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1)
SELECT l.stock_item_id, i.credit_note_reason, coalesce(sum(n.credited_quantity), 0) AS credited_quantity, count(DISTINCT i.invoice_id) AS credit_notes
FROM credit_note_lines n JOIN invoices i ON i.invoice_id = n.invoice_id AND i.is_credit_note
LEFT JOIN l ON l.order_line_id = n.order_line_id
GROUP BY ALL
