-- Items not sold in 2014 to customers delivering in the listed states.
SELECT s.stock_item_id, s.stock_item_name FROM stock_items s
WHERE s.stock_item_id NOT IN (
  SELECT l.stock_item_id FROM order_lines l
  JOIN sales_orders o ON o.order_id = l.order_id
  JOIN customer_accounts c ON c.customer_id = o.customer_id
  JOIN cities ci ON ci.city_id = c.delivery_city_id
  WHERE o.order_date >= DATE '2014-01-01' AND o.order_date < DATE '2015-01-01'
    AND lower(ci.state_province_name) IN ('tenbridor', 'mimijor'))
