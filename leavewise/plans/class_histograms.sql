-- Equal-width histograms per numeric column and churn class, each class over its own range.
WITH c AS (SELECT DISTINCT * FROM bank_customers), long AS (
  SELECT f.feature, CAST(c.Exited AS INTEGER) AS label,
         CASE f.feature WHEN 'CreditScore' THEN CAST(CreditScore AS DOUBLE) WHEN 'Age' THEN CAST(Age AS DOUBLE)
         WHEN 'Tenure' THEN CAST(Tenure AS DOUBLE) WHEN 'Balance' THEN Balance
         WHEN 'NumOfProducts' THEN CAST(NumOfProducts AS DOUBLE) WHEN 'HasCrCard' THEN CAST(HasCrCard AS DOUBLE)
         WHEN 'IsActiveMember' THEN CAST(IsActiveMember AS DOUBLE) WHEN 'EstimatedSalary' THEN EstimatedSalary END AS value
  FROM c, (VALUES ('CreditScore'), ('Age'), ('Tenure'), ('Balance'), ('NumOfProducts'), ('HasCrCard'), ('IsActiveMember'), ('EstimatedSalary')) f(feature)
), v AS (SELECT * FROM long WHERE value IS NOT NULL AND NOT isnan(value)),
m AS (SELECT feature, count(*) AS m FROM v GROUP BY feature),
r AS (SELECT feature, label, min(value) AS lo0, max(value) AS hi0 FROM v GROUP BY ALL),
e AS (
  SELECT r.feature, r.label, CAST(least(30, greatest(10, floor(sqrt(m.m)))) AS INTEGER) AS bins,
         CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
         CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
  FROM r JOIN m USING (feature)
), b AS (
  SELECT e.*, CAST(i AS INTEGER) AS bin,
         lo + CAST(i AS DOUBLE) * (hi - lo) / CAST(bins AS DOUBLE) AS bin_lo,
         lo + CAST(i + 1 AS DOUBLE) * (hi - lo) / CAST(bins AS DOUBLE) AS bin_hi
  FROM e, range(0, 30) t(i) WHERE i < bins
)
SELECT b.feature, b.label, b.bin, b.bin_lo, b.bin_hi, count(v.value) AS n
FROM b LEFT JOIN v ON v.feature = b.feature AND v.label = b.label AND v.value >= b.bin_lo
 AND (v.value < b.bin_hi OR (b.bin = b.bins - 1 AND v.value <= b.hi))
GROUP BY ALL
