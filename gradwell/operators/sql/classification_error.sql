-- Error rate of ctr_logistic_l2_v3 on libsvm/ctr/.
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
), w AS (
  SELECT col_id, weight FROM model_weights WHERE model = 'ctr_logistic_l2_v3'
), m AS (
  SELECT ex.path, ex.pos, ex.label,
         COALESCE((SELECT sum(w.weight * en.value) FROM en JOIN w USING (col_id)
                   WHERE en.path = ex.path AND en.pos = ex.pos), 0.0) AS margin
  FROM ex
)
SELECT count(*) AS n_examples, avg(CASE WHEN (CASE WHEN margin > 0 THEN 1.0 ELSE 0.0 END) <> label THEN 1.0 ELSE 0.0 END) AS error FROM m
