WITH l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
b AS (SELECT stock_item_id, sum(received_outers) AS received FROM purchase_order_lines GROUP BY 1),
p AS (SELECT stock_item_id, sum(picked_quantity) AS picked FROM l GROUP BY 1),
t AS (SELECT stock_item_id, greatest(0, coalesce(received * quantity_per_outer, 0) - coalesce(picked, 0)) AS stock
      FROM stock_items LEFT JOIN b USING (stock_item_id) LEFT JOIN p USING (stock_item_id)),
s AS (SELECT order_line_id, order_id, customer_id, stock_item_id, order_date, quantity - picked_quantity AS short_units,
             sum(quantity - picked_quantity) OVER (PARTITION BY stock_item_id ORDER BY order_date, order_id, order_line_id) AS asked
      FROM l JOIN sales_orders USING (order_id)
      WHERE quantity > picked_quantity AND order_id NOT IN (SELECT order_id FROM invoices WHERE order_id IS NOT NULL))
SELECT order_line_id, order_id, s.customer_id, stock_item_id, order_date, short_units,
       greatest(0, least(short_units, coalesce(stock, 0) - (asked - short_units))) AS allocated_units
FROM s LEFT JOIN t USING (stock_item_id)
