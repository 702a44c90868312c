WITH v AS (SELECT DISTINCT order_line_id, last_edited_when, order_id, coalesce(quantity * unit_price, 0) AS amount FROM order_lines),
c AS (SELECT date_trunc('month', last_edited_when)::DATE AS booked_month,
             row_number() OVER w AS version, amount - coalesce(lag(amount) OVER w, 0) AS change,
             first_value(order_id) OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) AS order_id
      FROM v WINDOW w AS (PARTITION BY order_line_id ORDER BY last_edited_when))
SELECT date_trunc('month', order_date)::DATE AS order_month, booked_month,
       count(*) FILTER (version = 1) AS new_lines, count(*) FILTER (version > 1) AS corrections, sum(change) AS revenue_change
FROM c LEFT JOIN sales_orders USING (order_id) GROUP BY 1, 2
