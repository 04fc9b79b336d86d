-- 0-based row labels of the .Y files of entry/ad/; the middle token is ignored.
WITH t AS (
  SELECT path, pos, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s
  FROM entry_lines WHERE starts_with(path, 'entry/ad/') AND ends_with(path, '.Y')
), k AS (
  SELECT path, pos, regexp_split_to_array(s, '\s+') AS tok FROM t WHERE s <> '' AND NOT starts_with(s, '%')
)
SELECT path, pos, CAST(tok[1] AS BIGINT) - 1 AS row_id, CAST(tok[3] AS DOUBLE) AS label
FROM k
