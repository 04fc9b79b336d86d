-- Each clean event with the events of its item and user that were known before it.
WITH d AS (
  SELECT DISTINCT ON (event_id) event_id, user_id, item_id, CAST(rating AS DOUBLE) AS rating,
         rated_at, ingested_at
  FROM rating_log
), c AS (SELECT *, greatest(rated_at, ingested_at) AS known_at FROM d WHERE user_id IS NOT NULL AND rating IS NOT NULL),
i AS (
  SELECT e.event_id, count(*) AS n, avg(o.rating) AS mean
  FROM c e JOIN c o ON o.item_id = e.item_id AND o.known_at < e.rated_at GROUP BY 1
), u AS (
  SELECT e.event_id, count(*) AS n, avg(o.rating) AS mean
  FROM c e JOIN c o ON o.user_id = e.user_id AND o.known_at < e.rated_at GROUP BY 1
)
SELECT c.event_id, user_id, item_id, rating, rated_at, coalesce(i.n, 0) AS item_n, i.mean AS item_avg,
       coalesce(u.n, 0) AS user_n, u.mean AS user_avg
FROM c LEFT JOIN i USING (event_id) LEFT JOIN u USING (event_id)
