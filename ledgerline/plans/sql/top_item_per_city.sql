-- Cities of Caldoria with their most delivered item(s) in 2016, or 'No Sales'.
WITH cl AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
cc AS (SELECT city_id, city_name, state_province_name FROM cities WHERE country_name = 'Caldoria'),
d AS (SELECT c.delivery_city_id AS city_id, l.stock_item_id FROM invoices i JOIN sales_orders o ON o.order_id = i.order_id
      JOIN cl l ON l.order_id = o.order_id JOIN customer_accounts c ON c.customer_id = o.customer_id
      WHERE o.order_date >= DATE '2016-01-01' AND o.order_date < DATE '2017-01-01'),
n AS (SELECT city_id, stock_item_id, count(*) AS deliveries FROM d GROUP BY 1, 2),
r AS (SELECT * FROM n QUALIFY rank() OVER (PARTITION BY city_id ORDER BY deliveries DESC) = 1)
SELECT cc.city_id, cc.city_name, cc.state_province_name, COALESCE(CAST(r.stock_item_id AS VARCHAR), 'No Sales') AS most_delivered_stockitem,
       r.deliveries
FROM cc LEFT JOIN r ON r.city_id = cc.city_id
