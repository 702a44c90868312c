-- Uninvoiced orders per customer, their value and whether it exceeds the credit limit.
WITH cl AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
v AS (SELECT order_id, sum(quantity * unit_price) AS revenue FROM cl GROUP BY 1),
o AS (SELECT o.order_id, o.customer_id FROM sales_orders o WHERE o.order_id NOT IN (SELECT order_id FROM invoices WHERE order_id IS NOT NULL)),
c AS (SELECT o.customer_id, count(*) AS open_orders, CAST(coalesce(sum(v.revenue), 0) AS DECIMAL(38,2)) AS open_value
      FROM o LEFT JOIN v USING (order_id) GROUP BY 1)
SELECT c.customer_id, a.customer_name, c.open_orders, c.open_value, a.credit_limit, a.is_on_credit_hold,
       CASE WHEN a.credit_limit IS NOT NULL THEN c.open_value > a.credit_limit END AS over_limit
FROM c JOIN customer_accounts a USING (customer_id)
