-- Per UTC event day accuracy of the stored factors.
WITH d AS (
  SELECT DISTINCT ON (event_id) event_id, user_id, item_id, CAST(rating AS DOUBLE) AS rating,
         rated_at, ingested_at, source
  FROM rating_log
), c AS (SELECT * FROM d WHERE user_id IS NOT NULL AND rating IS NOT NULL), uf AS (
  SELECT id AS user_id, CAST(features AS DOUBLE[]) AS u FROM user_factors
  WHERE features IS NOT NULL AND len(features) = 8 AND list_count(features) = 8
), vf AS (
  SELECT id AS item_id, CAST(features AS DOUBLE[]) AS v FROM item_factors
  WHERE features IS NOT NULL AND len(features) = 8 AND list_count(features) = 8
), p AS (SELECT CAST(make_timestamp(epoch_us(rated_at)) AS DATE) AS day, rating, list_reduce(list_transform(list_zip(u, v), lambda x: x[1] * x[2]), lambda a, b: a + b) AS prediction FROM c JOIN uf USING (user_id) JOIN vf USING (item_id))
SELECT day, count(*) AS n_scored, sum((prediction - rating) ^ 2) AS se, sqrt(sum((prediction - rating) ^ 2) / count(*)) AS rmse FROM p GROUP BY day
