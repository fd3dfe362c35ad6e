-- ROC-AUC per run and model by the rank-sum (Mann-Whitney) formula, ties at their average rank.
WITH s AS (
  SELECT DISTINCT score_id, batch_id, model_name, CustomerId, churn_proba
  FROM churn_scores WHERE churn_proba IS NOT NULL AND NOT isnan(churn_proba)
), c AS (
  SELECT DISTINCT CustomerId, CAST(Exited AS INTEGER) AS label FROM bank_customers
), l AS (
  SELECT s.*, c.label FROM s JOIN c USING (CustomerId)
), r AS (
  SELECT *, rank() OVER (PARTITION BY batch_id, model_name ORDER BY churn_proba)
            + (count(*) OVER (PARTITION BY batch_id, model_name, churn_proba) - 1) / 2.0 AS avg_rank
  FROM l
), g AS (
  SELECT batch_id, model_name, count(*) AS n, sum(label) AS positives,
         sum(CASE WHEN label = 1 THEN avg_rank ELSE 0 END) AS rank_sum
  FROM r GROUP BY batch_id, model_name
)
SELECT batch_id, model_name, n, CAST(positives AS BIGINT) AS positives,
       CASE WHEN positives > 0 AND n - positives > 0
            THEN (rank_sum - positives * (positives + 1) / 2.0) / (positives * (n - positives)) END AS roc_auc
FROM g
