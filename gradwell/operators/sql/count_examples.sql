-- Examples of libsvm/ctr/ before and after one copy.
WITH t AS (
  SELECT path, pos, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s
  FROM libsvm_lines WHERE starts_with(path, 'libsvm/ctr/')
), k AS (
  SELECT path, pos, string_split_regex(s, ' +') AS tok FROM t WHERE s <> '' AND NOT starts_with(s, '#')
), ex AS (
  SELECT path, pos, CAST(tok[1] AS DOUBLE) AS label, list_slice(tok, 2, len(tok)) AS pairs FROM k
), en AS (
  SELECT path, pos, label, CAST(split_part(p, ':', 1) AS INTEGER) - 1 AS col_id,
         CAST(split_part(p, ':', 2) AS DOUBLE) AS value
  FROM ex, unnest(ex.pairs) AS u(p)
)
SELECT count(*) AS n_examples, count(*) AS n_replicated FROM ex
