-- One row per element of each readable feed document's PurchaseOrders array.
WITH docs AS (
  SELECT feed_id, received_at, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY received_at) AS rn FROM purchase_feed) WHERE rn = 1
), arr AS (
  SELECT * FROM docs WHERE CASE WHEN json_valid(payload) THEN json_type(payload, '$.PurchaseOrders') = 'ARRAY' ELSE false END
), el AS (
  SELECT feed_id, received_at, idx, json_extract(payload, '$.PurchaseOrders[' || idx || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(payload, '$.PurchaseOrders') AS BIGINT))) AS idx FROM arr)
), f AS (
  SELECT feed_id, received_at, idx,
    CASE WHEN json_type(e, '$.Supplier') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN trim(json_extract_string(e, '$.Supplier')) END AS supplier,
    CASE WHEN json_type(e, '$.OrderDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(e, '$.OrderDate') END AS od,
    CASE WHEN json_type(e, '$.ExpectedDeliveryDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(e, '$.ExpectedDeliveryDate') END AS ed,
    CASE WHEN json_type(e, '$.DeliveryMethod') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(e, '$.DeliveryMethod') END AS dm,
    CASE WHEN json_type(e, '$.SupplierReference') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(e, '$.SupplierReference') END AS supplier_reference
  FROM el
), methods AS (
  SELECT lower(rtrim(delivery_method_name, ' ')) AS k, min(delivery_method_id) AS delivery_method_id FROM supplier_accounts GROUP BY 1
)
SELECT f.feed_id, CAST(f.idx AS INTEGER) AS element_index, f.received_at,
  CASE WHEN regexp_matches(f.supplier, '^[+-]?[0-9]+$') THEN TRY_CAST(f.supplier AS BIGINT) END AS supplier_id,
  CASE WHEN regexp_matches(f.od, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(f.od AS DATE) END AS order_date,
  CASE WHEN regexp_matches(f.ed, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(f.ed AS DATE) END AS expected_delivery_date,
  m.delivery_method_id, f.supplier_reference
FROM f LEFT JOIN methods m ON m.k = lower(rtrim(f.dm, ' '))
