-- One current row per order line.
SELECT order_line_id, order_id, stock_item_id, description, package_type_id, quantity, unit_price, tax_rate,
       picked_quantity, picking_completed_when, last_edited_by, last_edited_when
FROM (SELECT DISTINCT * FROM order_lines)
QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1
