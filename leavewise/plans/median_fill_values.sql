-- Exact median of each numeric feature's non-missing values.
WITH c AS (SELECT DISTINCT * FROM bank_customers), long AS (
  SELECT f.feature, CASE f.feature WHEN 'CreditScore' THEN CAST(CreditScore AS DOUBLE) WHEN 'Age' THEN CAST(Age AS DOUBLE)
         WHEN 'Tenure' THEN CAST(Tenure AS DOUBLE) WHEN 'Balance' THEN Balance
         WHEN 'NumOfProducts' THEN CAST(NumOfProducts AS DOUBLE) WHEN 'HasCrCard' THEN CAST(HasCrCard AS DOUBLE)
         WHEN 'IsActiveMember' THEN CAST(IsActiveMember AS DOUBLE) WHEN 'EstimatedSalary' THEN EstimatedSalary END AS value FROM c, (VALUES ('CreditScore'), ('Age'), ('Tenure'), ('Balance'), ('NumOfProducts'), ('HasCrCard'), ('IsActiveMember'), ('EstimatedSalary')) f(feature)
)
SELECT feature, median(CASE WHEN isnan(value) THEN NULL ELSE value END) AS fill_value FROM long GROUP BY feature
