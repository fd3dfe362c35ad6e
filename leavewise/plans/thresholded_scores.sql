-- Each score once with churn_pred = churn_proba >= 0.5, null when the probability is missing.
SELECT DISTINCT score_id, churn_proba,
       CASE WHEN churn_proba IS NULL OR isnan(churn_proba) THEN NULL ELSE CAST(churn_proba >= 0.5 AS INTEGER) END AS churn_pred
FROM churn_scores
