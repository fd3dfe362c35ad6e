-- Distance of each run's feature values from the training extract.
WITH q AS (SELECT DISTINCT request_id, batch_id, CreditScore, Geography, Gender, Age, Tenure, Balance, NumOfProducts, HasCrCard, IsActiveMember, EstimatedSalary FROM scoring_requests),
c AS (SELECT DISTINCT CustomerId, CreditScore, Geography, Gender, Age, Tenure, Balance, NumOfProducts, HasCrCard, IsActiveMember, EstimatedSalary FROM bank_customers),
r AS (
  SELECT batch_id, 'CreditScore' AS feature, CASE WHEN isnan(CAST(CreditScore AS DOUBLE)) THEN NULL ELSE CAST(CreditScore AS DOUBLE) END AS x, NULL AS v FROM q
  UNION ALL SELECT batch_id, 'Age' AS feature, CASE WHEN isnan(CAST(Age AS DOUBLE)) THEN NULL ELSE CAST(Age AS DOUBLE) END AS x, NULL AS v FROM q
  UNION ALL SELECT batch_id, 'Tenure' AS feature, CASE WHEN isnan(CAST(Tenure AS DOUBLE)) THEN NULL ELSE CAST(Tenure AS DOUBLE) END AS x, NULL AS v FROM q
  UNION ALL SELECT batch_id, 'Balance' AS feature, CASE WHEN isnan(CAST(Balance AS DOUBLE)) THEN NULL ELSE CAST(Balance AS DOUBLE) END AS x, NULL AS v FROM q
  UNION ALL SELECT batch_id, 'NumOfProducts' AS feature, CASE WHEN isnan(CAST(NumOfProducts AS DOUBLE)) THEN NULL ELSE CAST(NumOfProducts AS DOUBLE) END AS x, NULL AS v FROM q
  UNION ALL SELECT batch_id, 'HasCrCard' AS feature, CASE WHEN isnan(CAST(HasCrCard AS DOUBLE)) THEN NULL ELSE CAST(HasCrCard AS DOUBLE) END AS x, NULL AS v FROM q
  UNION ALL SELECT batch_id, 'IsActiveMember' AS feature, CASE WHEN isnan(CAST(IsActiveMember AS DOUBLE)) THEN NULL ELSE CAST(IsActiveMember AS DOUBLE) END AS x, NULL AS v FROM q
  UNION ALL SELECT batch_id, 'EstimatedSalary' AS feature, CASE WHEN isnan(CAST(EstimatedSalary AS DOUBLE)) THEN NULL ELSE CAST(EstimatedSalary AS DOUBLE) END AS x, NULL AS v FROM q
  UNION ALL SELECT batch_id, 'Geography', NULL, Geography FROM q
  UNION ALL SELECT batch_id, 'Gender', NULL, Gender FROM q
), t AS (
  SELECT 'CreditScore' AS feature, CASE WHEN isnan(CAST(CreditScore AS DOUBLE)) THEN NULL ELSE CAST(CreditScore AS DOUBLE) END AS x, NULL AS v FROM c
  UNION ALL SELECT 'Age' AS feature, CASE WHEN isnan(CAST(Age AS DOUBLE)) THEN NULL ELSE CAST(Age AS DOUBLE) END AS x, NULL AS v FROM c
  UNION ALL SELECT 'Tenure' AS feature, CASE WHEN isnan(CAST(Tenure AS DOUBLE)) THEN NULL ELSE CAST(Tenure AS DOUBLE) END AS x, NULL AS v FROM c
  UNION ALL SELECT 'Balance' AS feature, CASE WHEN isnan(CAST(Balance AS DOUBLE)) THEN NULL ELSE CAST(Balance AS DOUBLE) END AS x, NULL AS v FROM c
  UNION ALL SELECT 'NumOfProducts' AS feature, CASE WHEN isnan(CAST(NumOfProducts AS DOUBLE)) THEN NULL ELSE CAST(NumOfProducts AS DOUBLE) END AS x, NULL AS v FROM c
  UNION ALL SELECT 'HasCrCard' AS feature, CASE WHEN isnan(CAST(HasCrCard AS DOUBLE)) THEN NULL ELSE CAST(HasCrCard AS DOUBLE) END AS x, NULL AS v FROM c
  UNION ALL SELECT 'IsActiveMember' AS feature, CASE WHEN isnan(CAST(IsActiveMember AS DOUBLE)) THEN NULL ELSE CAST(IsActiveMember AS DOUBLE) END AS x, NULL AS v FROM c
  UNION ALL SELECT 'EstimatedSalary' AS feature, CASE WHEN isnan(CAST(EstimatedSalary AS DOUBLE)) THEN NULL ELSE CAST(EstimatedSalary AS DOUBLE) END AS x, NULL AS v FROM c
  UNION ALL SELECT 'Geography', NULL, Geography FROM c
  UNION ALL SELECT 'Gender', NULL, Gender FROM c
), size AS (
  SELECT batch_id, feature, count(*) AS n, count(*) FILTER (WHERE x IS NULL AND v IS NULL) / count(*) AS missing_share,
         count(x) AS numbers, count(v) AS texts FROM r GROUP BY ALL
), tsize AS (
  SELECT feature, count(*) FILTER (WHERE x IS NULL AND v IS NULL) / count(*) AS training_missing_share, count(x) AS numbers, count(v) AS texts FROM t GROUP BY ALL
), points AS (SELECT feature, x FROM r WHERE x IS NOT NULL UNION SELECT feature, x FROM t WHERE x IS NOT NULL),
tn AS (SELECT feature, x, count(*) AS k FROM t WHERE x IS NOT NULL GROUP BY ALL),
tc AS (SELECT p.feature, p.x, sum(coalesce(k, 0)) OVER (PARTITION BY p.feature ORDER BY p.x) AS below FROM points p LEFT JOIN tn USING (feature, x)),
rn AS (SELECT batch_id, feature, x, count(*) AS k FROM r WHERE x IS NOT NULL GROUP BY ALL),
rc AS (
  SELECT s.batch_id, tc.feature, tc.x, below, sum(coalesce(k, 0)) OVER (PARTITION BY s.batch_id, tc.feature ORDER BY tc.x) AS seen, s.numbers
  FROM tc JOIN size s USING (feature) LEFT JOIN rn ON rn.batch_id = s.batch_id AND rn.feature = tc.feature AND rn.x = tc.x
  WHERE s.numbers > 0
), dn AS (SELECT batch_id, feature, max(abs(seen / rc.numbers - below / tsize.numbers)) AS distance FROM rc JOIN tsize USING (feature) WHERE tsize.numbers > 0 GROUP BY ALL),
vs AS (SELECT feature, v FROM r WHERE v IS NOT NULL UNION SELECT feature, v FROM t WHERE v IS NOT NULL),
dv AS (
  SELECT s.batch_id, vs.feature, sum(abs(coalesce(a.k, 0) / s.texts - coalesce(b.k, 0) / tsize.texts)) / 2 AS distance
  FROM vs JOIN size s USING (feature) JOIN tsize USING (feature)
  LEFT JOIN (SELECT batch_id, feature, v, count(*) AS k FROM r GROUP BY ALL) a ON a.batch_id = s.batch_id AND a.feature = vs.feature AND a.v = vs.v
  LEFT JOIN (SELECT feature, v, count(*) AS k FROM t GROUP BY ALL) b ON b.feature = vs.feature AND b.v = vs.v
  WHERE s.texts > 0 AND tsize.texts > 0 GROUP BY ALL
)
SELECT size.batch_id, size.feature, size.n, size.missing_share, tsize.training_missing_share, coalesce(dn.distance, dv.distance) AS distance
FROM size JOIN tsize USING (feature) LEFT JOIN dn USING (batch_id, feature) LEFT JOIN dv USING (batch_id, feature)
