-- Invoices whose delivery log fails a check, with the first failing check.
WITH logs AS (
  SELECT invoice_id, returned_delivery_data AS j FROM invoices WHERE returned_delivery_data IS NOT NULL
), shape AS (
  SELECT invoice_id, j,
    CASE WHEN NOT coalesce(json_valid(j), false) THEN 'malformed'
         WHEN json_type(j, '$.Events') IS NULL OR json_type(j, '$.Events') <> 'ARRAY' OR json_array_length(j, '$.Events') = 0
              THEN 'no_events' END AS shape_reason
  FROM logs
), ev AS (
  SELECT invoice_id, json_extract(j, '$.Events[' || idx || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(j, '$.Events') AS BIGINT))) AS idx FROM shape WHERE shape_reason IS NULL)
), checks AS (
  SELECT invoice_id,
    bool_or(
      coalesce(json_type(e, '$.Event'), 'NULL') = 'NULL'
      OR coalesce(json_type(e, '$.EventTime'), 'NULL') = 'NULL'
      OR NOT (json_type(e, '$.EventTime') = 'VARCHAR'
              AND coalesce(regexp_matches(json_extract_string(e, '$.EventTime'),
                   '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$'), false)
              AND TRY_CAST(json_extract_string(e, '$.EventTime') AS TIMESTAMP) IS NOT NULL)
      OR NOT (coalesce(json_type(e, '$.DriverID'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
              OR (json_type(e, '$.DriverID') = 'VARCHAR' AND coalesce(regexp_matches(json_extract_string(e, '$.DriverID'), '^[0-9]+$'), false)))
    ) AS bad
  FROM ev GROUP BY invoice_id
)
SELECT s.invoice_id, coalesce(s.shape_reason, 'bad_event') AS reason
FROM shape s LEFT JOIN checks c USING (invoice_id)
WHERE s.shape_reason IS NOT NULL OR c.bad
