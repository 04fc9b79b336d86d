-- Days on which an item has at least 5 ratings and three times its mean of the seven days before.
WITH d AS (SELECT DISTINCT ON (event_id) * FROM rating_log),
c AS (
  SELECT item_id, CAST(epoch_us(rated_at) // 86400000000 AS BIGINT) AS no, count(*) AS n
  FROM d WHERE user_id IS NOT NULL AND rating IS NOT NULL GROUP BY 1, 2
), s AS (
  SELECT c.item_id, c.no, c.n, coalesce(sum(o.n) FILTER (o.no >= c.no - 7), 0) AS s, min(o.no) AS first_no
  FROM c LEFT JOIN c o ON o.item_id = c.item_id AND o.no < c.no GROUP BY 1, 2, 3
)
SELECT item_id, DATE '1970-01-01' + CAST(no AS INTEGER) AS day, n AS n_ratings, CAST(s AS DOUBLE) / 7 AS usual
FROM s WHERE n >= 5 AND 7 * n >= 3 * s AND first_no <= no - 7
