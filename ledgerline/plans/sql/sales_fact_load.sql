WITH l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
i AS (SELECT * FROM invoices WHERE NOT is_credit_note QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY invoice_id) = 1)
SELECT l.order_line_id, l.order_id, l.stock_item_id, o.customer_id, o.salesperson_person_id, o.order_date,
       c.state_province_code, c.country_name, i.invoice_id, i.invoice_date, CAST(i.confirmed_delivery_time AS DATE) AS delivered_on,
       l.quantity, l.quantity * l.unit_price AS revenue,
       CAST(round(CAST(l.quantity * l.unit_price AS DECIMAL(16,2)) * CAST(l.tax_rate AS DECIMAL(12,3)), 0) / 100 AS DECIMAL(20,2)) AS tax
FROM l LEFT JOIN sales_orders o USING (order_id) LEFT JOIN customer_accounts a USING (customer_id)
LEFT JOIN cities c ON c.city_id = a.delivery_city_id LEFT JOIN i ON i.order_id = l.order_id
