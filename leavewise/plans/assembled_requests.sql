-- Model input of each request: eight scaled numerics, then the Geography and Gender indicators.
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
req AS (SELECT row_number() OVER () AS rid, * FROM scoring_requests),
nums AS (
  SELECT req.rid, req.request_id, f.ord,
         (coalesce(CASE WHEN isnan(CASE f.feature WHEN 'CreditScore' THEN CAST(CreditScore AS DOUBLE) WHEN 'Age' THEN CAST(Age AS DOUBLE)
           WHEN 'Tenure' THEN CAST(Tenure AS DOUBLE) WHEN 'Balance' THEN Balance
           WHEN 'NumOfProducts' THEN CAST(NumOfProducts AS DOUBLE) WHEN 'HasCrCard' THEN CAST(HasCrCard AS DOUBLE)
           WHEN 'IsActiveMember' THEN CAST(IsActiveMember AS DOUBLE) WHEN 'EstimatedSalary' THEN EstimatedSalary END) THEN NULL
           ELSE CASE f.feature WHEN 'CreditScore' THEN CAST(CreditScore AS DOUBLE) WHEN 'Age' THEN CAST(Age AS DOUBLE)
           WHEN 'Tenure' THEN CAST(Tenure AS DOUBLE) WHEN 'Balance' THEN Balance
           WHEN 'NumOfProducts' THEN CAST(NumOfProducts AS DOUBLE) WHEN 'HasCrCard' THEN CAST(HasCrCard AS DOUBLE)
           WHEN 'IsActiveMember' THEN CAST(IsActiveMember AS DOUBLE) WHEN 'EstimatedSalary' THEN EstimatedSalary END END, mom.md)
          - mom.mu) / CASE WHEN mom.sd = 0 THEN 1 ELSE mom.sd END AS x
  FROM req, (VALUES ('CreditScore', 0), ('Age', 1), ('Tenure', 2), ('Balance', 3), ('NumOfProducts', 4),
                    ('HasCrCard', 5), ('IsActiveMember', 6), ('EstimatedSalary', 7)) f(feature, ord)
  JOIN mom ON mom.feature = f.feature
), cats AS (
  SELECT req.rid, req.request_id, 8 + CASE vocab.feature WHEN 'Geography' THEN 0 ELSE 1000 END AS ord, vocab.value,
         CAST(CASE WHEN coalesce(CASE vocab.feature WHEN 'Geography' THEN req.Geography ELSE req.Gender END, modes.mode) = vocab.value
              THEN 1 ELSE 0 END AS DOUBLE) AS x
  FROM req, vocab JOIN modes USING (feature)
), allx AS (
  SELECT rid, request_id, ord, '' AS value, x FROM nums UNION ALL SELECT rid, request_id, ord, value, x FROM cats
)
SELECT request_id, list(x ORDER BY ord, value) AS features FROM allx GROUP BY rid, request_id
