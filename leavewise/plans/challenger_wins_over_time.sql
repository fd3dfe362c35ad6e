-- Each run's winner and the challenger's share of wins up to it.
WITH runs AS (
WITH s AS (
  SELECT DISTINCT score_id, batch_id, model_name, CustomerId, churn_proba, scored_at
  FROM churn_scores
  WHERE churn_proba IS NOT NULL AND NOT isnan(churn_proba) AND model_name IN ('hgb', 'hgb_challenger')
), latest AS (
  SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY batch_id, model_name, CustomerId ORDER BY scored_at DESC, score_id DESC) = 1
), both_ AS (
  SELECT batch_id, CustomerId FROM latest GROUP BY batch_id, CustomerId HAVING count(*) = 2
), c AS (SELECT DISTINCT CustomerId, CAST(Exited AS INTEGER) AS label FROM bank_customers),
l AS (SELECT latest.*, c.label FROM latest JOIN both_ USING (batch_id, CustomerId) JOIN c USING (CustomerId)),
r AS (
  SELECT *, rank() OVER (PARTITION BY batch_id, model_name ORDER BY churn_proba)
            + (count(*) OVER (PARTITION BY batch_id, model_name, churn_proba) - 1) / 2.0 AS avg_rank
  FROM l
), g AS (
  SELECT batch_id, model_name, count(*) AS n, sum(label) AS P, sum(CASE WHEN label = 1 THEN avg_rank ELSE 0 END) AS rs
  FROM r GROUP BY ALL
), a AS (
  SELECT *, CASE WHEN P > 0 AND n - P > 0 THEN (rs - P * (P + 1) / 2.0) / (P * (n - P)) END AS auc FROM g
)
SELECT h.batch_id, h.n, CAST(h.P AS BIGINT) AS positives, h.auc AS auc_hgb, x.auc AS auc_challenger,
       CASE WHEN h.auc IS NOT NULL AND x.auc IS NOT NULL AND x.auc > h.auc THEN 'hgb_challenger' ELSE 'hgb' END AS winner
FROM a h JOIN a x ON h.batch_id = x.batch_id AND h.model_name = 'hgb' AND x.model_name = 'hgb_challenger'
)
SELECT batch_id, auc_hgb, auc_challenger, winner, count(*) OVER w AS runs,
       count(*) FILTER (WHERE winner = 'hgb_challenger') OVER w AS challenger_wins,
       count(*) FILTER (WHERE winner = 'hgb_challenger') OVER w / count(*) OVER w AS win_rate
FROM runs WINDOW w AS (ORDER BY batch_id ROWS UNBOUNDED PRECEDING)
