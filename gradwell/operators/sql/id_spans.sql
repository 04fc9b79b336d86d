-- Largest user and item ids plus one.
WITH t AS (
  SELECT path, pos, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s
  FROM rating_lines WHERE starts_with(path, 'ratings/main/')
), k AS (
  SELECT path, pos, regexp_split_to_array(s, '\s+') AS tok FROM t WHERE s <> '' AND NOT starts_with(s, '%')
), r AS (
  SELECT path, pos, CAST(tok[1] AS BIGINT) AS user_id, CAST(tok[2] AS BIGINT) AS item_id,
         CAST(tok[3] AS DOUBLE) AS rating FROM k
)
SELECT max(user_id) + 1 AS user_span, max(item_id) + 1 AS item_span FROM r
