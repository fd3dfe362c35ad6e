-- Pearson correlation of every ordered pair of the numeric columns and Exited, pairwise complete.
WITH c AS (SELECT DISTINCT * FROM bank_customers), long AS (
  SELECT c.CustomerId, f.feature,
         CASE WHEN f.feature = 'Exited' THEN CAST(Exited AS DOUBLE) ELSE CASE f.feature WHEN 'CreditScore' THEN CAST(CreditScore AS DOUBLE) WHEN 'Age' THEN CAST(Age AS DOUBLE)
         WHEN 'Tenure' THEN CAST(Tenure AS DOUBLE) WHEN 'Balance' THEN Balance
         WHEN 'NumOfProducts' THEN CAST(NumOfProducts AS DOUBLE) WHEN 'HasCrCard' THEN CAST(HasCrCard AS DOUBLE)
         WHEN 'IsActiveMember' THEN CAST(IsActiveMember AS DOUBLE) WHEN 'EstimatedSalary' THEN EstimatedSalary END END AS value
  FROM c, (VALUES ('CreditScore'), ('Age'), ('Tenure'), ('Balance'), ('NumOfProducts'), ('HasCrCard'), ('IsActiveMember'), ('EstimatedSalary'), ('Exited')) f(feature)
), v AS (SELECT CustomerId, feature, CASE WHEN isnan(value) THEN NULL ELSE value END AS value FROM long),
p AS (
  SELECT x.feature AS a, y.feature AS b, x.value AS va, y.value AS vb
  FROM v x JOIN v y USING (CustomerId) WHERE x.value IS NOT NULL AND y.value IS NOT NULL
), s AS (
  SELECT a, b, count(*) AS k, var_pop(va) AS sa, var_pop(vb) AS sb, corr(va, vb) AS r FROM p GROUP BY ALL
), pairs AS (SELECT x.feature AS a, y.feature AS b FROM (SELECT DISTINCT feature FROM long) x, (SELECT DISTINCT feature FROM long) y)
SELECT pairs.a, pairs.b,
       CASE WHEN k >= 2 AND sa > 0 AND sb > 0 THEN (CASE WHEN pairs.a = pairs.b THEN 1.0 ELSE r END) END AS corr
FROM pairs LEFT JOIN s ON s.a = pairs.a AND s.b = pairs.b
