-- Customers with more than 2000 units of Drinkware items in 2016.
WITH cl AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
items AS (SELECT DISTINCT stock_item_id FROM stock_item_groups WHERE lower(stock_group_name) = 'drinkware'),
q AS (SELECT o.customer_id FROM cl l JOIN sales_orders o USING (order_id)
      WHERE l.stock_item_id IN (SELECT stock_item_id FROM items) AND o.order_date >= DATE '2016-01-01' AND o.order_date < DATE '2017-01-01'
      GROUP BY 1 HAVING sum(l.quantity) > 2000)
SELECT customer_id, customer_name, postal_city_id FROM customer_accounts WHERE customer_id IN (SELECT customer_id FROM q)
