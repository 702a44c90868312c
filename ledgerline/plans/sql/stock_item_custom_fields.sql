-- Custom fields JSON of each stock item as typed columns.
WITH s AS (
  SELECT stock_item_id, custom_fields AS j,
         CASE WHEN custom_fields IS NOT NULL AND json_valid(custom_fields) THEN true ELSE false END AS ok
  FROM stock_items
)
SELECT stock_item_id,
  CASE WHEN ok AND json_type(j, '$.CountryOfManufacture') = 'VARCHAR' THEN json_extract_string(j, '$.CountryOfManufacture') END AS country_of_manufacture,
  CASE WHEN ok AND json_type(j, '$.Range') = 'VARCHAR' THEN json_extract_string(j, '$.Range') END AS range,
  CASE WHEN ok AND json_type(j, '$.MinimumAge') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(j, '$.MinimumAge') AS INTEGER) END AS minimum_age,
  CASE WHEN ok AND json_type(j, '$.Tags') = 'ARRAY' THEN json_extract_string(j, '$.Tags[*]') END AS tags,
  ok AS parse_ok
FROM s
