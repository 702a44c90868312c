-- Stock items with 18 copied columns, two custom-field scalars and shelf life in days.
SELECT stock_item_id, stock_item_name, supplier_id, color_id, unit_package_id, outer_package_id, brand, size, lead_time_days,
       quantity_per_outer, is_chiller_stock, barcode, tax_rate, unit_price, recommended_retail_price, typical_weight_per_unit,
       marketing_comments, internal_comments,
       CASE WHEN json_valid(custom_fields) AND json_type(custom_fields, '$.CountryOfManufacture') NOT IN ('OBJECT', 'ARRAY', 'NULL')
            THEN json_extract_string(custom_fields, '$.CountryOfManufacture') END AS country_of_manufacture,
       CASE WHEN json_valid(custom_fields) AND json_type(custom_fields, '$.Range') NOT IN ('OBJECT', 'ARRAY', 'NULL')
            THEN json_extract_string(custom_fields, '$.Range') END AS range,
       CAST(date_diff('day', CAST(valid_from AS DATE), CAST(valid_to AS DATE)) AS INTEGER) AS shelf_life
FROM stock_items
