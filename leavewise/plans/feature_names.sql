-- Name of every model input position: numerics, then one name per training category.
WITH c AS (SELECT DISTINCT * FROM bank_customers), names AS (
  SELECT 0 AS grp, ord, name AS name FROM (VALUES (0, 'CreditScore'), (1, 'Age'), (2, 'Tenure'), (3, 'Balance'),
    (4, 'NumOfProducts'), (5, 'HasCrCard'), (6, 'IsActiveMember'), (7, 'EstimatedSalary')) t(ord, name)
  UNION ALL SELECT 1, 0, 'Geography_' || g FROM (SELECT DISTINCT Geography AS g FROM c WHERE Geography IS NOT NULL)
  UNION ALL SELECT 2, 0, 'Gender_' || g FROM (SELECT DISTINCT Gender AS g FROM c WHERE Gender IS NOT NULL)
)
SELECT CAST(row_number() OVER (ORDER BY grp, ord, name) - 1 AS INTEGER) AS position, name FROM names
