-- Cities of Caldoria with each item invoiced to them in 2016, or 'No Sales'.
WITH cl AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
cc AS (SELECT city_id, city_name, state_province_name FROM cities WHERE country_name = 'Caldoria'),
d AS (SELECT c.delivery_city_id AS city_id, l.stock_item_id FROM invoices i JOIN sales_orders o ON o.order_id = i.order_id
      JOIN cl l ON l.order_id = o.order_id JOIN customer_accounts c ON c.customer_id = o.customer_id
      WHERE o.order_date >= DATE '2016-01-01' AND o.order_date < DATE '2017-01-01')
SELECT cc.city_id, cc.city_name, cc.state_province_name, COALESCE(CAST(x.stock_item_id AS VARCHAR), 'No Sales') AS most_delivered_stockitem
FROM cc LEFT JOIN (SELECT DISTINCT city_id, stock_item_id FROM d) x ON x.city_id = cc.city_id
