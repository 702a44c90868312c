-- One row per distinct payload with its first arrival and number of feed ids.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY payload ORDER BY received_at, feed_id) AS rn FROM purchase_feed),
c AS (SELECT payload, count(DISTINCT feed_id) AS copies FROM purchase_feed GROUP BY payload)
SELECT r.feed_id AS first_feed_id, r.received_at AS first_received_at, r.source_system, c.copies, r.payload
FROM r JOIN c ON c.payload = r.payload WHERE r.rn = 1
