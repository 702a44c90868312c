SELECT invoice_id, order_id, o.customer_id, expected_delivery_date, confirmed_delivery_time::DATE AS delivered_on,
       date_diff('day', expected_delivery_date, confirmed_delivery_time::DATE) AS days_late
FROM invoices i JOIN sales_orders o USING (order_id) WHERE confirmed_delivery_time::DATE > expected_delivery_date
