-- Each order's backorder chain followed to its end, never revisiting an order.
WITH RECURSIVE nxt AS (
  SELECT o.order_id AS cur, o.backorder_order_id AS nxt FROM sales_orders o
  WHERE o.backorder_order_id IS NOT NULL AND o.backorder_order_id IN (SELECT order_id FROM sales_orders)
), walk AS (
  SELECT order_id, order_id AS cur, [order_id] AS seen, 0 AS steps FROM sales_orders WHERE backorder_order_id IS NOT NULL
  UNION ALL
  SELECT w.order_id, n.nxt, list_append(w.seen, n.nxt), w.steps + 1
  FROM walk w JOIN nxt n ON n.cur = w.cur WHERE NOT list_contains(w.seen, n.nxt)
)
SELECT order_id, arg_max(cur, steps) AS final_order_id, CAST(max(steps) AS INTEGER) AS steps FROM walk GROUP BY order_id
