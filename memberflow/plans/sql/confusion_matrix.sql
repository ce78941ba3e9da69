-- Confusion matrix of the stand-in prediction.
SELECT a.actual, a.predicted, coalesce(n, 0)::BIGINT AS count
FROM (SELECT * FROM (VALUES (0), (1)) x(actual), (VALUES (0), (1)) y(predicted)) a
LEFT JOIN (SELECT label AS actual, (has_login > 0.5)::INTEGER AS predicted, count(*) AS n FROM {{feature_table_build}} f WHERE cohort = 'training' GROUP BY ALL) c
  ON a.actual = c.actual AND a.predicted = c.predicted
