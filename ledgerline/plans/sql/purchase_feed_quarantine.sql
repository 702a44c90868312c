-- Feed documents failing validation, with the first failing check.
WITH docs AS (
  SELECT feed_id, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY received_at) AS rn FROM purchase_feed) WHERE rn = 1
), shape AS (
  SELECT feed_id, payload,
    CASE WHEN NOT coalesce(json_valid(payload), false) THEN 'malformed'
         WHEN json_type(payload, '$.PurchaseOrders') <> 'ARRAY' OR json_type(payload, '$.PurchaseOrders') IS NULL
              OR json_array_length(payload, '$.PurchaseOrders') = 0 THEN 'no_orders' END AS shape_reason
  FROM docs
), el AS (
  SELECT feed_id, json_extract(payload, '$.PurchaseOrders[' || idx || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(payload, '$.PurchaseOrders') AS BIGINT))) AS idx FROM shape WHERE shape_reason IS NULL)
), txt AS (
  SELECT feed_id,
    CASE WHEN json_type(e, '$.Supplier') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN trim(json_extract_string(e, '$.Supplier')) END AS supplier,
    CASE WHEN json_type(e, '$.OrderDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(e, '$.OrderDate') END AS od,
    CASE WHEN json_type(e, '$.ExpectedDeliveryDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(e, '$.ExpectedDeliveryDate') END AS ed,
    CASE WHEN json_type(e, '$.DeliveryMethod') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN lower(trim(json_extract_string(e, '$.DeliveryMethod'))) END AS dm,
    CASE WHEN json_type(e, '$.UnitPrice') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(e, '$.UnitPrice') END AS price
  FROM el
), flags AS (
  SELECT feed_id,
    bool_or(NOT coalesce(regexp_matches(supplier, '^[+-]?[0-9]+$')
                         AND TRY_CAST(supplier AS BIGINT) IN (SELECT supplier_id FROM supplier_accounts), false)) AS bad_supplier,
    bool_or(NOT coalesce(regexp_matches(od, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'), false)
            OR NOT coalesce(regexp_matches(ed, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'), false)) AS bad_date,
    bool_or(NOT coalesce(dm IN (SELECT lower(trim(delivery_method_name)) FROM supplier_accounts), false)) AS bad_method,
    bool_or(NOT coalesce(regexp_matches(price, '^[0-9]+(\.[0-9]+)?$'), false)) AS bad_price
  FROM txt GROUP BY feed_id
)
SELECT s.feed_id,
  CASE WHEN s.shape_reason IS NOT NULL THEN s.shape_reason
       WHEN f.bad_supplier THEN 'bad_supplier' WHEN f.bad_date THEN 'bad_date'
       WHEN f.bad_method THEN 'bad_method' WHEN f.bad_price THEN 'bad_price' END AS reason
FROM shape s LEFT JOIN flags f USING (feed_id)
WHERE s.shape_reason IS NOT NULL OR f.bad_supplier OR f.bad_date OR f.bad_method OR f.bad_price
