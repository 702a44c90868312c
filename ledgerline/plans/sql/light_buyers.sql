-- Customers with at most 10 units of 'mug' items in 2016.
WITH cl AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
q AS (SELECT o.customer_id FROM cl l JOIN sales_orders o USING (order_id) JOIN stock_items si USING (stock_item_id)
      WHERE si.stock_item_name ILIKE '%mug%' AND o.order_date >= DATE '2016-01-01' AND o.order_date < DATE '2017-01-01'
      GROUP BY 1 HAVING sum(l.quantity) <= 10)
SELECT c.customer_id, c.customer_name, c.phone_number, p.full_name AS primary_contact_name
FROM customer_accounts c JOIN q USING (customer_id) JOIN people p ON p.person_id = c.primary_contact_person_id
