-- ROC-AUC, average precision, metrics at 0.5 and top-5%/10% recall per model, runs pooled.
WITH s AS (
  SELECT DISTINCT score_id, batch_id, model_name, CustomerId, churn_proba
  FROM churn_scores WHERE churn_proba IS NOT NULL AND NOT isnan(churn_proba)
), c AS (
  SELECT DISTINCT CustomerId, CAST(Exited AS INTEGER) AS label FROM bank_customers
), l AS (
  SELECT s.*, c.label FROM s JOIN c USING (CustomerId)
), r AS (
  SELECT *,
         rank() OVER (PARTITION BY model_name ORDER BY churn_proba)
           + (count(*) OVER (PARTITION BY model_name, churn_proba) - 1) / 2.0 AS avg_rank,
         sum(label) OVER (PARTITION BY model_name ORDER BY churn_proba DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp_ge,
         count(*) OVER (PARTITION BY model_name ORDER BY churn_proba DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_ge,
         row_number() OVER (PARTITION BY model_name ORDER BY churn_proba DESC, CustomerId, score_id) AS rk,
         count(*) OVER (PARTITION BY model_name) AS n_all
  FROM l
), g AS (
  SELECT model_name, count(*) AS n, sum(label) AS P,
         sum(CASE WHEN label = 1 THEN avg_rank ELSE 0 END) AS rank_sum,
         sum(CASE WHEN label = 1 THEN tp_ge / n_ge ELSE 0 END) AS ap_sum,
         count(*) FILTER (WHERE label = 1 AND churn_proba >= 0.5) AS tp,
         count(*) FILTER (WHERE label = 0 AND churn_proba >= 0.5) AS fp,
         count(*) FILTER (WHERE label = 1 AND churn_proba < 0.5) AS fn,
         count(*) FILTER (WHERE label = 0 AND churn_proba < 0.5) AS tn,
         count(*) FILTER (WHERE label = 1 AND rk <= greatest(1, ceil(n_all * CAST(0.05 AS DOUBLE)))) AS cap05,
         count(*) FILTER (WHERE label = 1 AND rk <= greatest(1, ceil(n_all * CAST(0.10 AS DOUBLE)))) AS cap10
  FROM r GROUP BY model_name
)
SELECT model_name, n, CAST(P AS BIGINT) AS positives,
       CASE WHEN P > 0 AND n - P > 0 THEN (rank_sum - P * (P + 1) / 2.0) / (P * (n - P)) END AS roc_auc,
       CASE WHEN P > 0 THEN ap_sum / P END AS pr_auc,
       (tp + tn) / n AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       CAST(0.5 AS DOUBLE) AS threshold,
       CASE WHEN P = 0 THEN 0.0 ELSE cap05 / P END AS top_05_recall,
       CASE WHEN P = 0 THEN 0.0 ELSE cap10 / P END AS top_10_recall,
       CASE WHEN P = 0 THEN 0.0 ELSE cap05 / P END AS top_05pct_recall,
       CASE WHEN P = 0 THEN 0.0 ELSE cap10 / P END AS top_10pct_recall
FROM g
