-- PSI of each run's score cells (10 equal-width) against the model's first run, shares floored at 1e-4.
WITH s AS (
  SELECT DISTINCT score_id, batch_id, model_name, churn_proba
  FROM churn_scores WHERE churn_proba IS NOT NULL AND NOT isnan(churn_proba)
), c AS (
  SELECT batch_id, model_name, CAST(least(9, greatest(0, floor(churn_proba * 10))) AS INTEGER) AS cell, count(*) AS k
  FROM s GROUP BY ALL
), n AS (SELECT batch_id, model_name, sum(k) AS n FROM c GROUP BY ALL),
g AS (SELECT n.*, CAST(i AS INTEGER) AS cell FROM n, range(10) t(i)),
f AS (
  SELECT g.batch_id, g.model_name, g.n, g.cell, greatest(1e-4, coalesce(c.k, 0) / g.n) AS a
  FROM g LEFT JOIN c USING (batch_id, model_name, cell)
), e AS (
  SELECT *, first(a ORDER BY batch_id) OVER (PARTITION BY model_name, cell) AS e FROM f
)
SELECT batch_id, model_name, CAST(max(n) AS BIGINT) AS n, sum((a - e) * ln(a / e)) AS psi FROM e GROUP BY ALL
