WITH l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
r AS (SELECT order_id, sum(quantity * coalesce(unit_price, 0)) AS revenue FROM l GROUP BY order_id),
c AS (SELECT customer_id, count(DISTINCT order_date) AS n, min(order_date) AS a, max(order_date) AS last_order_date, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue
      FROM sales_orders LEFT JOIN r USING (order_id) WHERE order_date <= DATE '2016-05-31' GROUP BY customer_id HAVING count(DISTINCT order_date) > 1),
g AS (SELECT *, (last_order_date - a) / (n - 1) AS usual_gap_days FROM c),
o AS (SELECT *, DATE '2016-05-31' - last_order_date - usual_gap_days AS overdue_days FROM g),
m AS (SELECT *, revenue / n * overdue_days / usual_gap_days AS missed_revenue FROM o WHERE overdue_days > 0)
SELECT CAST(row_number() OVER (ORDER BY missed_revenue DESC, m.customer_id) AS INTEGER) AS position, m.customer_id, customer_name, phone_number,
       last_order_date, usual_gap_days, overdue_days, missed_revenue
FROM m LEFT JOIN customer_accounts USING (customer_id) ORDER BY position LIMIT 100
