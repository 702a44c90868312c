-- Units received and picked per item and month, with the running on-hand balance.
WITH cl AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
r AS (SELECT l.stock_item_id, CAST(date_trunc('month', l.last_receipt_date) AS DATE) AS month, sum(l.received_outers * si.quantity_per_outer) AS received_units
      FROM purchase_order_lines l JOIN stock_items si USING (stock_item_id) WHERE l.last_receipt_date IS NOT NULL GROUP BY 1, 2),
p AS (SELECT stock_item_id, CAST(date_trunc('month', picking_completed_when) AS DATE) AS month, sum(picked_quantity) AS picked_units
      FROM cl WHERE picking_completed_when IS NOT NULL GROUP BY 1, 2),
m AS (SELECT coalesce(r.stock_item_id, p.stock_item_id) AS stock_item_id, coalesce(r.month, p.month) AS month,
             CAST(coalesce(r.received_units, 0) AS BIGINT) AS received_units, CAST(coalesce(p.picked_units, 0) AS BIGINT) AS picked_units
      FROM r FULL JOIN p ON r.stock_item_id = p.stock_item_id AND r.month = p.month)
SELECT stock_item_id, month, received_units, picked_units,
       CAST(sum(received_units - picked_units) OVER (PARTITION BY stock_item_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS on_hand_units
FROM m
