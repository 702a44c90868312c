WITH l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
b AS (SELECT stock_item_id, sum(received_outers) AS received,
             sum(CASE WHEN NOT is_order_line_finalized AND received_outers < ordered_outers THEN ordered_outers - received_outers END) AS due
      FROM purchase_order_lines GROUP BY 1),
p AS (SELECT stock_item_id, sum(picked_quantity) AS picked FROM l GROUP BY 1),
s AS (SELECT stock_item_id, sum(quantity) AS sales FROM l JOIN sales_orders USING (order_id)
      WHERE order_date > DATE '2016-05-31' - INTERVAL 90 DAY AND order_date <= DATE '2016-05-31' GROUP BY 1),
t AS (SELECT stock_item_id, supplier_id, quantity_per_outer AS q, coalesce(received, 0) * quantity_per_outer - coalesce(picked, 0) AS on_hand_units,
             coalesce(due, 0) * quantity_per_outer AS on_order_units, coalesce(sales, 0) * lead_time_days / 90 AS lead_time_demand
      FROM stock_items LEFT JOIN b USING (stock_item_id) LEFT JOIN p USING (stock_item_id) LEFT JOIN s USING (stock_item_id))
SELECT stock_item_id, supplier_id, on_hand_units, on_order_units, lead_time_demand,
       CASE WHEN q >= 1 THEN ceil((lead_time_demand - on_hand_units - on_order_units) / q) END AS outers_to_order
FROM t WHERE on_hand_units + on_order_units < lead_time_demand
