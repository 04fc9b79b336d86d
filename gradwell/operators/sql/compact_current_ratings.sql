-- Current record of every user-item pair, however the table is compacted.
WITH d AS (
  SELECT DISTINCT ON (event_id) event_id, user_id, item_id, CAST(rating AS DOUBLE) AS rating,
         rated_at, ingested_at, source
  FROM rating_log
), c AS (SELECT * FROM d WHERE user_id IS NOT NULL AND rating IS NOT NULL), o AS (SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, ingested_at DESC, event_id DESC) AS rn,
                count(*) OVER (PARTITION BY user_id, item_id) AS n_events FROM c)
SELECT user_id, item_id, rating, rated_at, event_id, n_events FROM o WHERE rn = 1
