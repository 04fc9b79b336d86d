-- Clean distinct events with distinct users and items.
WITH d AS (
  SELECT DISTINCT ON (event_id) event_id, user_id, item_id, CAST(rating AS DOUBLE) AS rating,
         rated_at, ingested_at, source
  FROM rating_log
), c AS (SELECT * FROM d WHERE user_id IS NOT NULL AND rating IS NOT NULL)
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items FROM c
