-- One new stock item per feed document, from element 0 of its PurchaseOrders array.
WITH docs AS (
  SELECT feed_id, received_at, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY received_at) AS rn FROM purchase_feed) WHERE rn = 1
), firsts AS (
  SELECT feed_id, received_at, json_extract(payload, '$.PurchaseOrders[0]') AS e FROM docs
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload, '$.PurchaseOrders') = 'ARRAY'
             AND json_array_length(payload, '$.PurchaseOrders') > 0 ELSE false END
), f AS (
  SELECT feed_id, received_at, e,
    row_number() OVER (ORDER BY received_at, feed_id) AS n
  FROM firsts
), v AS (
  SELECT n, e,
    CASE WHEN json_type(e, '$.StockItemName') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(e, '$.StockItemName') END AS stock_item_name,
    CASE WHEN json_type(e, '$.Brand') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(e, '$.Brand') END AS brand,
    CASE WHEN json_type(e, '$.Supplier') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN trim(json_extract_string(e, '$.Supplier')) END AS supplier,
    CASE WHEN json_type(e, '$.UnitPackageId') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN trim(json_extract_string(e, '$.UnitPackageId')) END AS unit_package,
    CASE WHEN json_type(e, '$.LeadTimeDays') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN trim(json_extract_string(e, '$.LeadTimeDays')) END AS lead,
    CASE WHEN json_type(e, '$.QuantityPerOuter') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN trim(json_extract_string(e, '$.QuantityPerOuter')) END AS qpo,
    CASE WHEN json_type(e, '$.TaxRate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(e, '$.TaxRate') END AS tax,
    CASE WHEN json_type(e, '$.UnitPrice') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(e, '$.UnitPrice') END AS price,
    CASE WHEN json_type(e, '$.RecommendedRetailPrice') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(e, '$.RecommendedRetailPrice') END AS rrp,
    CASE WHEN json_type(e, '$.TypicalWeightPerUnit') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(e, '$.TypicalWeightPerUnit') END AS weight,
    CASE WHEN json_type(e, '$.OuterPackageId') = 'ARRAY' AND json_type(e, '$.OuterPackageId[0]') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(e, '$.OuterPackageId[0]') AS BIGINT) END AS outer_package_id
  FROM f
)
SELECT (SELECT coalesce(max(stock_item_id), 0) FROM stock_items) + n AS stock_item_id,
  stock_item_name,
  CASE WHEN regexp_matches(supplier, '^[+-]?[0-9]+$') THEN TRY_CAST(supplier AS BIGINT) END AS supplier_id,
  CAST(NULL AS BIGINT) AS color_id,
  CASE WHEN regexp_matches(unit_package, '^[+-]?[0-9]+$') THEN TRY_CAST(unit_package AS BIGINT) END AS unit_package_id,
  outer_package_id, brand, CAST(NULL AS VARCHAR) AS size,
  CASE WHEN regexp_matches(lead, '^[+-]?[0-9]+$') THEN TRY_CAST(lead AS INTEGER) END AS lead_time_days,
  CASE WHEN regexp_matches(qpo, '^[+-]?[0-9]+$') THEN TRY_CAST(qpo AS INTEGER) END AS quantity_per_outer,
  false AS is_chiller_stock, CAST(NULL AS VARCHAR) AS barcode,
  TRY_CAST(tax AS DECIMAL(18,3)) AS tax_rate, TRY_CAST(price AS DECIMAL(18,2)) AS unit_price,
  TRY_CAST(rrp AS DECIMAL(18,2)) AS recommended_retail_price, TRY_CAST(weight AS DECIMAL(18,3)) AS typical_weight_per_unit,
  CAST(NULL AS VARCHAR) AS marketing_comments, CAST(NULL AS VARCHAR) AS internal_comments, CAST(NULL AS BLOB) AS photo,
  CAST(NULL AS VARCHAR) AS custom_fields, CAST(NULL AS VARCHAR) AS tags, CAST(NULL AS VARCHAR) AS search_details,
  CAST(7 AS BIGINT) AS last_edited_by, TIMESTAMP '2016-06-01 00:00:00' AS valid_from,
  (SELECT max(valid_to) FROM stock_items) AS valid_to
FROM v
