-- Invoices whose delivery log has an object as third event.
SELECT invoice_id, order_id FROM invoices
WHERE CASE WHEN json_valid(returned_delivery_data) THEN json_type(returned_delivery_data, '$.Events[2]') = 'OBJECT' ELSE false END
