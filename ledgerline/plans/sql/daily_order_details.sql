-- Current order lines of 2014-07-01 with item, address, geography, customer and contact.
WITH cl AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1)
SELECT l.order_line_id, si.stock_item_name, c.delivery_address_line1, c.delivery_address_line2, ci.state_province_name,
       ci.city_name, ci.country_name, c.customer_name, p.full_name AS contact_name, c.phone_number AS customer_phone, l.quantity
FROM cl l JOIN sales_orders o USING (order_id) JOIN stock_items si USING (stock_item_id)
JOIN customer_accounts c ON c.customer_id = o.customer_id JOIN people p ON p.person_id = c.primary_contact_person_id
JOIN cities ci ON ci.city_id = c.delivery_city_id
WHERE o.order_date = DATE '2014-07-01'
