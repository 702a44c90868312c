-- Outers ordered per item in 2013.
SELECT l.stock_item_id, CAST(sum(l.ordered_outers) AS BIGINT) AS total_outers
FROM purchase_order_lines l JOIN purchase_orders o ON o.purchase_order_id = l.purchase_order_id
WHERE o.order_date >= DATE '2013-01-01' AND o.order_date < DATE '2014-01-01'
GROUP BY l.stock_item_id
