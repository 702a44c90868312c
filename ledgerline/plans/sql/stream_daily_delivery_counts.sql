-- Invoices, credit notes, deliveries and rejected attempts per invoice date.
WITH r AS (
  SELECT invoice_id,
    CASE WHEN json_valid(returned_delivery_data) AND json_type(returned_delivery_data, '$.Events') = 'ARRAY'
         THEN len(list_filter(json_extract_string(returned_delivery_data, '$.Events[*].Status'), lambda x: x = 'Rejected')) ELSE 0 END AS rejected
  FROM invoices
)
SELECT i.invoice_date, count(*) AS invoices, count(*) FILTER (WHERE i.is_credit_note) AS credit_notes,
       count(i.confirmed_delivery_time) AS delivered, CAST(sum(coalesce(r.rejected, 0)) AS BIGINT) AS rejected_attempts
FROM invoices i JOIN r USING (invoice_id) GROUP BY 1
