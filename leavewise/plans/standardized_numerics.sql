-- Per customer, each numeric median-filled and scaled by the mean and population sd of the filled values.
WITH c AS (SELECT DISTINCT * FROM bank_customers), long AS (
  SELECT c.CustomerId, f.feature, CASE f.feature WHEN 'CreditScore' THEN CAST(CreditScore AS DOUBLE) WHEN 'Age' THEN CAST(Age AS DOUBLE)
         WHEN 'Tenure' THEN CAST(Tenure AS DOUBLE) WHEN 'Balance' THEN Balance
         WHEN 'NumOfProducts' THEN CAST(NumOfProducts AS DOUBLE) WHEN 'HasCrCard' THEN CAST(HasCrCard AS DOUBLE)
         WHEN 'IsActiveMember' THEN CAST(IsActiveMember AS DOUBLE) WHEN 'EstimatedSalary' THEN EstimatedSalary END AS value FROM c, (VALUES ('CreditScore'), ('Age'), ('Tenure'), ('Balance'), ('NumOfProducts'), ('HasCrCard'), ('IsActiveMember'), ('EstimatedSalary')) f(feature)
), v AS (SELECT CustomerId, feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM long),
med AS (SELECT feature, median(value) AS md FROM v GROUP BY feature),
filled AS (SELECT v.CustomerId, v.feature, coalesce(v.value, med.md) AS x FROM v JOIN med USING (feature)),
mom AS (SELECT feature, md, avg(x) AS mu, stddev_pop(x) AS sd FROM filled JOIN med USING (feature) GROUP BY feature, md),
modes AS (
  SELECT feature, value AS mode FROM (
    SELECT 'Geography' AS feature, Geography AS value FROM c UNION ALL SELECT 'Gender', Gender FROM c
  ) WHERE value IS NOT NULL GROUP BY feature, value
  QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) = 1
),
vocab AS (
  SELECT DISTINCT 'Geography' AS feature, Geography AS value FROM c WHERE Geography IS NOT NULL
  UNION SELECT DISTINCT 'Gender', Gender FROM c WHERE Gender IS NOT NULL
),
z AS (
  SELECT CustomerId, feature, (x - mu) / CASE WHEN sd = 0 THEN 1 ELSE sd END AS z FROM filled JOIN mom USING (feature)
)
SELECT CustomerId,
  max(z) FILTER (WHERE feature = 'CreditScore') AS CreditScore, max(z) FILTER (WHERE feature = 'Age') AS Age,
  max(z) FILTER (WHERE feature = 'Tenure') AS Tenure, max(z) FILTER (WHERE feature = 'Balance') AS Balance,
  max(z) FILTER (WHERE feature = 'NumOfProducts') AS NumOfProducts, max(z) FILTER (WHERE feature = 'HasCrCard') AS HasCrCard,
  max(z) FILTER (WHERE feature = 'IsActiveMember') AS IsActiveMember,
  max(z) FILTER (WHERE feature = 'EstimatedSalary') AS EstimatedSalary
FROM z GROUP BY CustomerId
