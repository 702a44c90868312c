-- Units sold in 2015 per country of manufacture.
WITH cl AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY last_edited_when DESC) = 1),
it AS (SELECT stock_item_id,
         CASE WHEN json_valid(custom_fields) AND json_type(custom_fields, '$.CountryOfManufacture') NOT IN ('OBJECT', 'ARRAY', 'NULL')
              THEN json_extract_string(custom_fields, '$.CountryOfManufacture') END AS country_of_manufacture
       FROM stock_items)
SELECT it.country_of_manufacture, CAST(sum(l.quantity) AS BIGINT) AS total_quantity
FROM cl l JOIN sales_orders o USING (order_id) JOIN it USING (stock_item_id)
WHERE o.order_date >= DATE '2015-01-01' AND o.order_date < DATE '2016-01-01'
GROUP BY 1
