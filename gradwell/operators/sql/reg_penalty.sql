-- L2 penalty with lambda 0.01 of every stored model.
SELECT model, 0.005 * sum(weight * weight) AS penalty FROM model_weights GROUP BY model
