-- The ten heaviest-selling items by units per delivery country (exact units).
WITH cl AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
u AS (SELECT ci.country_name, l.stock_item_id, sum(l.quantity) AS units
      FROM cl l JOIN sales_orders o USING (order_id) JOIN customer_accounts c ON c.customer_id = o.customer_id
      JOIN cities ci ON ci.city_id = c.delivery_city_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY country_name ORDER BY units DESC, stock_item_id) AS rank FROM u)
SELECT country_name, CAST(rank AS INTEGER) AS rank, stock_item_id, CAST(units AS BIGINT) AS est_units FROM r WHERE rank <= 10
