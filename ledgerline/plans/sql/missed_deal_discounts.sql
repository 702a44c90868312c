WITH l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
d AS (SELECT l.order_line_id, l.order_id, o.customer_id, l.stock_item_id, s.special_deal_id, l.unit_price, l.quantity,
             least(s.unit_price, i.unit_price - s.discount_amount,
                   CAST(round(CAST(i.unit_price AS DECIMAL(16,2)) * CAST(100 - s.discount_percentage AS DECIMAL(12,3)), 0) / 100 AS DECIMAL(18,2))) AS deal_price
      FROM l JOIN sales_orders o USING (order_id) LEFT JOIN stock_items i ON i.stock_item_id = l.stock_item_id
      JOIN special_deals s ON o.order_date BETWEEN s.start_date AND s.end_date
       AND (s.stock_item_id IS NULL OR s.stock_item_id = l.stock_item_id) AND (s.customer_id IS NULL OR s.customer_id = o.customer_id))
SELECT order_line_id, order_id, customer_id, stock_item_id, special_deal_id, unit_price, deal_price, (unit_price - deal_price) * quantity AS overcharge
FROM (SELECT * FROM d WHERE deal_price IS NOT NULL QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY deal_price, special_deal_id) = 1)
WHERE unit_price > deal_price
