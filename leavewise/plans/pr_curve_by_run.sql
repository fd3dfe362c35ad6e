-- Precision-recall points per run and model, one per distinct score, plus (recall 0, precision 1).
WITH s AS (
  SELECT DISTINCT score_id, batch_id, model_name, CustomerId, churn_proba
  FROM churn_scores WHERE churn_proba IS NOT NULL AND NOT isnan(churn_proba)
), c AS (
  SELECT DISTINCT CustomerId, CAST(Exited AS INTEGER) AS label FROM bank_customers
), l AS (
  SELECT s.*, c.label FROM s JOIN c USING (CustomerId)
), t AS (
  SELECT batch_id, model_name, churn_proba AS s, sum(label) AS pos, sum(1 - label) AS neg
  FROM l GROUP BY ALL
), cum AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY batch_id, model_name) AS P,
         row_number() OVER w AS i
  FROM t WINDOW w AS (PARTITION BY batch_id, model_name ORDER BY s DESC ROWS UNBOUNDED PRECEDING)
)
SELECT batch_id, model_name, CAST(i AS INTEGER) AS point, s AS threshold, tp / P AS recall, tp / (tp + fp) AS precision
FROM cum WHERE P > 0
UNION ALL
SELECT DISTINCT batch_id, model_name, 0, NULL, 0.0, 1.0 FROM cum WHERE P > 0
