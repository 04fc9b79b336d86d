-- Distinct clean events of the feed.
WITH d AS (
  SELECT DISTINCT ON (event_id) event_id, user_id, item_id, CAST(rating AS DOUBLE) AS rating,
         rated_at, ingested_at, source
  FROM rating_log
), c AS (SELECT * FROM d WHERE user_id IS NOT NULL AND rating IS NOT NULL)
SELECT event_id, user_id, item_id, rating, rated_at, ingested_at, source FROM c
