-- The twenty most rated items.
WITH d AS (
  SELECT DISTINCT ON (event_id) event_id, user_id, item_id, CAST(rating AS DOUBLE) AS rating,
         rated_at, ingested_at, source
  FROM rating_log
), c AS (SELECT * FROM d WHERE user_id IS NOT NULL AND rating IS NOT NULL), s AS (SELECT item_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM c GROUP BY item_id)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, item_id) AS INTEGER) AS rank, item_id, n_ratings, avg_rating
FROM s ORDER BY n_ratings DESC, item_id LIMIT 20
