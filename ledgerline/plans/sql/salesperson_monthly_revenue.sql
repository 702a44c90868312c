-- Orders and revenue per salesperson and month with the year-to-date running revenue.
WITH cl AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
m AS (SELECT o.salesperson_person_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month, count(DISTINCT o.order_id) AS orders,
             coalesce(sum(l.quantity * l.unit_price), 0) AS revenue
      FROM cl l JOIN sales_orders o USING (order_id) GROUP BY 1, 2)
SELECT salesperson_person_id, month, orders, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(sum(revenue) OVER (PARTITION BY salesperson_person_id, year(month) ORDER BY month) AS DECIMAL(38,2)) AS ytd_revenue
FROM m
