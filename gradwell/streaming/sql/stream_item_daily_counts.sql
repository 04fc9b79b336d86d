-- Per item and UTC event day counts and means.
WITH d AS (
  SELECT DISTINCT ON (event_id) event_id, user_id, item_id, CAST(rating AS DOUBLE) AS rating,
         rated_at, ingested_at, source
  FROM rating_log
), c AS (SELECT * FROM d WHERE user_id IS NOT NULL AND rating IS NOT NULL)
SELECT item_id, CAST(make_timestamp(epoch_us(rated_at)) AS DATE) AS day, count(*) AS n_ratings, avg(rating) AS avg_rating FROM c GROUP BY ALL
