-- Units sold per stock group with one column per year 2013-2017.
WITH cl AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
g AS (SELECT DISTINCT stock_item_id, stock_group_id, stock_group_name FROM stock_item_groups),
x AS (SELECT g.stock_group_name, year(o.order_date) AS y, l.quantity FROM cl l JOIN sales_orders o USING (order_id) JOIN g USING (stock_item_id))
SELECT stock_group_name,
  CAST(sum(CASE WHEN y = 2013 THEN quantity END) AS BIGINT) AS "2013",
  CAST(sum(CASE WHEN y = 2014 THEN quantity END) AS BIGINT) AS "2014",
  CAST(sum(CASE WHEN y = 2015 THEN quantity END) AS BIGINT) AS "2015",
  CAST(sum(CASE WHEN y = 2016 THEN quantity END) AS BIGINT) AS "2016",
  CAST(sum(CASE WHEN y = 2017 THEN quantity END) AS BIGINT) AS "2017"
FROM x GROUP BY 1
