-- ROC points per run and model: origin, then distinct scores from the top, collinear inner points dropped.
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
         sum(neg) OVER (PARTITION BY batch_id, model_name) AS N,
         row_number() OVER w AS i,
         count(*) OVER (PARTITION BY batch_id, model_name) AS m
  FROM t WINDOW w AS (PARTITION BY batch_id, model_name ORDER BY s DESC ROWS UNBOUNDED PRECEDING)
), d AS (
  SELECT *, lead(fp) OVER w2 - 2 * fp + lag(fp) OVER w2 AS d2fp,
            lead(tp) OVER w2 - 2 * tp + lag(tp) OVER w2 AS d2tp
  FROM cum WINDOW w2 AS (PARTITION BY batch_id, model_name ORDER BY i)
), k AS (
  SELECT * FROM d WHERE P > 0 AND N > 0 AND (i = 1 OR i = m OR d2fp <> 0 OR d2tp <> 0)
)
SELECT batch_id, model_name, CAST(row_number() OVER (PARTITION BY batch_id, model_name ORDER BY s DESC) AS INTEGER) AS point,
       s AS threshold, fp / N AS fpr, tp / P AS tpr
FROM k
UNION ALL
SELECT DISTINCT batch_id, model_name, 0, NULL, 0.0, 0.0 FROM k
