-- Recency, frequency and monetary scores by position in each ordering.
WITH cl AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
amt AS (SELECT order_id, sum(quantity * unit_price) AS amount FROM cl GROUP BY 1),
c AS (SELECT o.customer_id, CAST(date_diff('day', max(o.order_date), DATE '2016-05-31') AS INTEGER) AS recency_days,
             count(*) AS frequency, CAST(coalesce(sum(a.amount), 0) AS DECIMAL(38,2)) AS monetary
      FROM sales_orders o LEFT JOIN amt a USING (order_id) GROUP BY 1),
n AS (SELECT count(*) AS n FROM c)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + (5 * (row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1)) // n AS INTEGER) AS r_score,
  CAST(1 + (5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1)) // n AS INTEGER) AS f_score,
  CAST(1 + (5 * (row_number() OVER (ORDER BY monetary, customer_id) - 1)) // n AS INTEGER) AS m_score
FROM c, n
