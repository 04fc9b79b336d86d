-- Dense weights of ctr_logistic_l2_v3 up to its largest stored index.
WITH m AS (SELECT col_id, weight FROM model_weights WHERE model = 'ctr_logistic_l2_v3')
SELECT CAST(r.i AS INTEGER) AS col_id, COALESCE(m.weight, 0.0) AS weight
FROM range((SELECT max(col_id) + 1 FROM m)) AS r(i) LEFT JOIN m ON m.col_id = r.i
