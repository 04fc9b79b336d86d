-- Predictions joined to observed ratings by pair.
WITH t AS (
  SELECT path, pos, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s
  FROM rating_lines WHERE starts_with(path, 'ratings/main/')
), k AS (
  SELECT path, pos, regexp_split_to_array(s, '\s+') AS tok FROM t WHERE s <> '' AND NOT starts_with(s, '%')
), r AS (
  SELECT path, pos, CAST(tok[1] AS BIGINT) AS user_id, CAST(tok[2] AS BIGINT) AS item_id,
         CAST(tok[3] AS DOUBLE) AS rating FROM k
), uf AS (
  SELECT id AS user_id, CAST(features AS DOUBLE[]) AS u FROM user_factors
  WHERE features IS NOT NULL AND len(features) = 8 AND list_count(features) = 8
), vf AS (
  SELECT id AS item_id, CAST(features AS DOUBLE[]) AS v FROM item_factors
  WHERE features IS NOT NULL AND len(features) = 8 AND list_count(features) = 8
), p AS (
  SELECT user_id, item_id, list_reduce(list_transform(list_zip(u, v), lambda x: x[1] * x[2]), lambda a, b: a + b) AS prediction FROM r JOIN uf USING (user_id) JOIN vf USING (item_id)
)
SELECT p.user_id, p.item_id, p.prediction, r.rating FROM p JOIN r USING (user_id, item_id)
