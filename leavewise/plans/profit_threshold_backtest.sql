-- Profit of each run at the threshold that earned most in the model's earlier runs, and at 0.5.
WITH s AS (
  SELECT DISTINCT score_id, batch_id, model_name, CustomerId, churn_proba
  FROM churn_scores WHERE churn_proba IS NOT NULL AND NOT isnan(churn_proba)
), c AS (
  SELECT DISTINCT CustomerId, CAST(Exited AS INTEGER) AS label FROM bank_customers
), l AS (
  SELECT s.*, c.label FROM s JOIN c USING (CustomerId)
), grid AS (
  SELECT CAST(i AS INTEGER) AS grid_index,
         CAST(i AS DOUBLE) * ((CAST(0.95 AS DOUBLE) - CAST(0.05 AS DOUBLE)) / CAST(180 AS DOUBLE)) + CAST(0.05 AS DOUBLE) AS threshold
  FROM range(181) t(i)
), g AS (
  SELECT l.batch_id, l.model_name, grid.grid_index, grid.threshold,
         count(*) FILTER (WHERE label = 1 AND churn_proba >= threshold) AS tp,
         count(*) FILTER (WHERE label = 0 AND churn_proba >= threshold) AS fp,
         count(*) FILTER (WHERE label = 1 AND churn_proba < threshold) AS fn,
         count(*) FILTER (WHERE label = 0 AND churn_proba < threshold) AS tn
  FROM l, grid GROUP BY ALL
), e AS (
  SELECT g.*, tp + fp AS contacts, scenario, tp * save_rate * customer_value - (tp + fp) * contact_cost AS profit,
         sum(tp) OVER w * save_rate * customer_value - sum(tp + fp) OVER w * contact_cost AS earlier
  FROM g, campaign_scenarios
  WINDOW w AS (PARTITION BY model_name, grid_index, scenario ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), best AS (
  SELECT * FROM (SELECT *, max(earlier) OVER (PARTITION BY batch_id, model_name, scenario) AS most FROM e)
  WHERE earlier >= most - 0.01
  QUALIFY row_number() OVER (PARTITION BY batch_id, model_name, scenario ORDER BY grid_index) = 1
), half AS (
  SELECT batch_id, model_name, scenario, count(*) FILTER (WHERE churn_proba >= CAST(0.5 AS DOUBLE)) AS contacts,
         coalesce(sum(label * save_rate * customer_value - contact_cost) FILTER (WHERE churn_proba >= CAST(0.5 AS DOUBLE)), 0) AS profit
  FROM l, campaign_scenarios GROUP BY ALL
)
SELECT half.batch_id, half.model_name, half.scenario, coalesce(best.threshold, 0.5) AS threshold,
       coalesce(best.contacts, half.contacts) AS contacts, coalesce(best.profit, half.profit) AS profit, half.profit AS default_profit
FROM half LEFT JOIN best USING (batch_id, model_name, scenario)
