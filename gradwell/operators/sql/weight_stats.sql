-- Sparsity and norms of every stored model.
SELECT model, count(*) FILTER (WHERE weight <> 0) AS nnz, sum(abs(weight)) AS l1,
       sum(weight * weight) AS l2_squared, CAST(max(col_id) AS INTEGER) AS max_col_id
FROM model_weights GROUP BY model
