-- Distinct line edits and distinct orders per hour of edit time.
WITH e AS (SELECT DISTINCT order_line_id, last_edited_when, order_id FROM order_lines)
SELECT CAST(date_trunc('hour', last_edited_when) AS TIMESTAMP) AS hour_start, count(*) AS line_events, count(DISTINCT order_id) AS orders
FROM e GROUP BY 1
