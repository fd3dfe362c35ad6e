-- Churn rate per stored Geography and Gender value, ranked within the column.
WITH c AS (SELECT DISTINCT * FROM bank_customers), l AS (
  SELECT 'Geography' AS feature, Geography AS value, Exited FROM c
  UNION ALL SELECT 'Gender', Gender, Exited FROM c
), g AS (
  SELECT feature, value, count(*) AS n, avg(Exited) AS churn_rate FROM l WHERE value IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY feature ORDER BY churn_rate DESC, value) AS INTEGER) AS rank FROM g
