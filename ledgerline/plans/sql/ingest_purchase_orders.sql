-- One new purchase order per element of the feed's PurchaseOrders arrays, keyed above the existing ones.
WITH docs AS (
  SELECT feed_id, received_at, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY received_at) AS rn FROM purchase_feed) WHERE rn = 1
), arr AS (
  SELECT feed_id, received_at, payload FROM docs
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload, '$.PurchaseOrders') = 'ARRAY' ELSE false END
), el AS (
  SELECT feed_id, received_at, idx, json_extract(payload, '$.PurchaseOrders[' || idx || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(payload, '$.PurchaseOrders') AS BIGINT))) AS idx FROM arr)
), f AS (
  SELECT feed_id, received_at, idx,
    CASE WHEN json_type(e, '$.Supplier') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(e, '$.Supplier') END AS supplier,
    CASE WHEN json_type(e, '$.OrderDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(e, '$.OrderDate') END AS od,
    CASE WHEN json_type(e, '$.ExpectedDeliveryDate') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(e, '$.ExpectedDeliveryDate') END AS ed,
    CASE WHEN json_type(e, '$.DeliveryMethod') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(e, '$.DeliveryMethod') END AS dm,
    CASE WHEN json_type(e, '$.SupplierReference') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(e, '$.SupplierReference') END AS supplier_reference
  FROM el
), t AS (
  SELECT *,
    CASE WHEN regexp_matches(trim(supplier), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(supplier) AS BIGINT) END AS supplier_id,
    CASE WHEN regexp_matches(od, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(od AS DATE) END AS order_date,
    CASE WHEN regexp_matches(ed, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(ed AS DATE) END AS expected_delivery_date,
    row_number() OVER (ORDER BY received_at, feed_id, idx) AS n
  FROM f
), methods AS (
  SELECT lower(rtrim(delivery_method_name, ' ')) AS k, min(delivery_method_id) AS delivery_method_id FROM supplier_accounts GROUP BY 1
), editors AS (
  SELECT supplier_id, min(last_edited_by) AS last_edited_by FROM purchase_orders GROUP BY 1
)
SELECT (SELECT coalesce(max(purchase_order_id), 0) FROM purchase_orders) + t.n AS purchase_order_id,
       t.supplier_id, t.order_date, m.delivery_method_id, s.primary_contact_person_id AS contact_person_id,
       t.expected_delivery_date, t.supplier_reference, false AS is_order_finalized,
       CAST(NULL AS VARCHAR) AS comments, CAST(NULL AS VARCHAR) AS internal_comments, ed.last_edited_by,
       TIMESTAMP '2016-06-01 00:00:00' AS last_edited_when
FROM t
LEFT JOIN methods m ON m.k = lower(rtrim(t.dm, ' '))
LEFT JOIN supplier_accounts s ON s.supplier_id = t.supplier_id
LEFT JOIN editors ed ON ed.supplier_id = t.supplier_id
