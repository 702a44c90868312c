-- One row per delivery log event with typed fields.
WITH v AS (
  SELECT invoice_id, returned_delivery_data AS j FROM invoices
  WHERE CASE WHEN json_valid(returned_delivery_data) THEN json_type(returned_delivery_data, '$.Events') = 'ARRAY' ELSE false END
), e AS (
  SELECT invoice_id, j, unnest(range(CAST(json_array_length(j, '$.Events') AS BIGINT))) AS idx FROM v
), f AS (
  SELECT invoice_id, idx, j, json_extract(j, '$.Events[' || idx || ']') AS ev FROM e
)
SELECT invoice_id, CAST(idx AS INTEGER) AS event_index,
  CASE WHEN json_type(ev, '$.Event') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(ev, '$.Event') END AS event,
  TRY_CAST(CASE WHEN json_type(ev, '$.EventTime') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(ev, '$.EventTime') END AS TIMESTAMP) AS event_time,
  CASE WHEN json_type(ev, '$.ConNote') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(ev, '$.ConNote') END AS con_note,
  TRY_CAST(CASE WHEN json_type(ev, '$.DriverID') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(ev, '$.DriverID') END AS INTEGER) AS driver_id,
  TRY_CAST(CASE WHEN json_type(ev, '$.Latitude') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(ev, '$.Latitude') END AS DECIMAL(10,7)) AS latitude,
  TRY_CAST(CASE WHEN json_type(ev, '$.Longitude') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(ev, '$.Longitude') END AS DECIMAL(10,7)) AS longitude,
  CASE WHEN json_type(ev, '$.Status') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(ev, '$.Status') END AS status,
  TRY_CAST(CASE WHEN json_type(j, '$.DeliveredWhen') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(j, '$.DeliveredWhen') END AS TIMESTAMP) AS delivered_when,
  CASE WHEN json_type(j, '$.ReceivedBy') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(j, '$.ReceivedBy') END AS received_by
FROM f
