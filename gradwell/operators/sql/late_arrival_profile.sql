-- Arrival-day lateness profile with a 24-hour threshold.
WITH d AS (
  SELECT DISTINCT ON (event_id) event_id, user_id, item_id, CAST(rating AS DOUBLE) AS rating,
         rated_at, ingested_at, source
  FROM rating_log
), c AS (SELECT * FROM d WHERE user_id IS NOT NULL AND rating IS NOT NULL), x AS (SELECT CAST(make_timestamp(epoch_us(ingested_at)) AS DATE) AS day, (epoch_us(ingested_at) - epoch_us(rated_at)) / 3600000000.0 AS delay FROM c)
SELECT day, count(*) AS n_records, count(*) FILTER (WHERE delay > 24) AS n_late, max(delay) AS max_delay_hours FROM x GROUP BY day
