-- Rating lines under ratings/ that break a rule, with the first rule they break.
WITH t AS (
  SELECT path, pos, line, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s
  FROM rating_lines WHERE starts_with(path, 'ratings/')
), k AS (
  SELECT path, pos, line, regexp_split_to_array(s, '\s+') AS tok FROM t WHERE s <> '' AND NOT starts_with(s, '%')
)
SELECT path, pos, line,
       CASE WHEN len(tok) <> 3 THEN 'tokens' ELSE 'number' END AS reason
FROM k
WHERE len(tok) <> 3
   OR NOT regexp_full_match(tok[1], '[+-]?[0-9]+')
   OR NOT regexp_full_match(tok[2], '[+-]?[0-9]+')
   OR NOT regexp_full_match(tok[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
