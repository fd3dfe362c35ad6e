-- Churners among the k = max(1, ceil(n * f)) highest scores per run and model, f in 0.05, 0.10, 0.20.
WITH s AS (
  SELECT DISTINCT score_id, batch_id, model_name, CustomerId, churn_proba
  FROM churn_scores WHERE churn_proba IS NOT NULL AND NOT isnan(churn_proba)
), c AS (
  SELECT DISTINCT CustomerId, CAST(Exited AS INTEGER) AS label FROM bank_customers
), l AS (
  SELECT s.*, c.label FROM s JOIN c USING (CustomerId)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, model_name ORDER BY churn_proba DESC, CustomerId, score_id) AS rk,
         count(*) OVER (PARTITION BY batch_id, model_name) AS n,
         sum(label) OVER (PARTITION BY batch_id, model_name) AS P
  FROM l
), f AS (SELECT * FROM (VALUES (CAST(0.05 AS DOUBLE)), (CAST(0.10 AS DOUBLE)), (CAST(0.20 AS DOUBLE))) t(top_frac))
SELECT batch_id, model_name, top_frac, CAST(greatest(1, ceil(n * top_frac)) AS BIGINT) AS k,
       CAST(count(*) FILTER (WHERE label = 1 AND rk <= greatest(1, ceil(n * top_frac))) AS BIGINT) AS captured,
       CASE WHEN max(P) = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE label = 1 AND rk <= greatest(1, ceil(n * top_frac))) / max(P) END AS recall
FROM r, f GROUP BY batch_id, model_name, top_frac, n
