-- Items whose custom fields name Vesmark as country of manufacture.
SELECT stock_item_id, stock_item_name FROM stock_items
WHERE CASE WHEN json_valid(custom_fields) AND json_type(custom_fields, '$.CountryOfManufacture') = 'VARCHAR'
           THEN lower(rtrim(json_extract_string(custom_fields, '$.CountryOfManufacture'), ' ')) = 'vesmark' ELSE false END
