-- Average precision per run and model: mean over positives of the precision at their score.
WITH s AS (
  SELECT DISTINCT score_id, batch_id, model_name, CustomerId, churn_proba
  FROM churn_scores WHERE churn_proba IS NOT NULL AND NOT isnan(churn_proba)
), c AS (
  SELECT DISTINCT CustomerId, CAST(Exited AS INTEGER) AS label FROM bank_customers
), l AS (
  SELECT s.*, c.label FROM s JOIN c USING (CustomerId)
), r AS (
  SELECT *, sum(label) OVER w AS tp, count(*) OVER w AS ge
  FROM l WINDOW w AS (PARTITION BY batch_id, model_name ORDER BY churn_proba DESC
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT batch_id, model_name, count(*) AS n, CAST(sum(label) AS BIGINT) AS positives,
       CASE WHEN sum(label) > 0 THEN sum(CASE WHEN label = 1 THEN tp / ge ELSE 0 END) / sum(label) END
         AS average_precision
FROM r GROUP BY batch_id, model_name
