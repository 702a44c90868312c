-- Units ordered and picked per item.
WITH cl AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1)
SELECT stock_item_id, CAST(sum(quantity) AS BIGINT) AS ordered_units, CAST(sum(picked_quantity) AS BIGINT) AS picked_units,
       CASE WHEN sum(quantity) > 0 THEN CAST(sum(picked_quantity) AS DOUBLE) / CAST(sum(quantity) AS DOUBLE) END AS fill_rate
FROM cl GROUP BY 1
