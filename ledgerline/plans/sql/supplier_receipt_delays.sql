-- Receipt delays against expected delivery per supplier.
WITH d AS (SELECT o.supplier_id, date_diff('day', o.expected_delivery_date, l.last_receipt_date) AS delay
           FROM purchase_order_lines l JOIN purchase_orders o USING (purchase_order_id)
           WHERE l.last_receipt_date IS NOT NULL AND o.expected_delivery_date IS NOT NULL)
SELECT supplier_id, count(*) AS lines, avg(delay) AS avg_delay, CAST(max(delay) AS INTEGER) AS max_delay,
       count(*) FILTER (WHERE delay > 0) AS late_lines
FROM d GROUP BY 1
