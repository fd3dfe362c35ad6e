-- Trait combinations that churn more than every wider combination.
WITH c AS (
  SELECT DISTINCT CustomerId, Geography, Gender, NumOfProducts, IsActiveMember, CAST(floor(Age / 10) * 10 AS BIGINT) AS age_from, Exited FROM bank_customers
), g AS (
  SELECT Geography, Gender, NumOfProducts, IsActiveMember, age_from, GROUPING(Geography) AS o_Geography, GROUPING(Gender) AS o_Gender, GROUPING(NumOfProducts) AS o_NumOfProducts, GROUPING(IsActiveMember) AS o_IsActiveMember, GROUPING(age_from) AS o_age_from, count(*) AS n, CAST(sum(Exited) AS BIGINT) AS churners, sum(Exited) / count(*) AS churn_rate
  FROM c GROUP BY CUBE (Geography, Gender, NumOfProducts, IsActiveMember, age_from)
), f AS (
  SELECT * FROM g WHERE (o_Geography = 1 OR Geography IS NOT NULL) AND (o_Gender = 1 OR Gender IS NOT NULL) AND (o_NumOfProducts = 1 OR NumOfProducts IS NOT NULL) AND (o_IsActiveMember = 1 OR IsActiveMember IS NOT NULL) AND (o_age_from = 1 OR age_from IS NOT NULL) AND n * 100 >= (SELECT count(*) FROM c)
), k AS (
  SELECT a.* FROM f a WHERE NOT (a.o_Geography = 1 AND a.o_Gender = 1 AND a.o_NumOfProducts = 1 AND a.o_IsActiveMember = 1 AND a.o_age_from = 1) AND NOT EXISTS (
    SELECT 1 FROM f b WHERE b.churn_rate >= a.churn_rate AND NOT (a.o_Geography = b.o_Geography AND a.o_Gender = b.o_Gender AND a.o_NumOfProducts = b.o_NumOfProducts AND a.o_IsActiveMember = b.o_IsActiveMember AND a.o_age_from = b.o_age_from)
      AND (b.o_Geography = 1 OR b.Geography IS NOT DISTINCT FROM a.Geography) AND (b.o_Gender = 1 OR b.Gender IS NOT DISTINCT FROM a.Gender) AND (b.o_NumOfProducts = 1 OR b.NumOfProducts IS NOT DISTINCT FROM a.NumOfProducts) AND (b.o_IsActiveMember = 1 OR b.IsActiveMember IS NOT DISTINCT FROM a.IsActiveMember) AND (b.o_age_from = 1 OR b.age_from IS NOT DISTINCT FROM a.age_from))
)
SELECT Geography, Gender, NumOfProducts, IsActiveMember, age_from, n, churners, churn_rate, churn_rate / (SELECT avg(Exited) FROM c) AS lift, rank() OVER (ORDER BY churn_rate DESC) AS rank FROM k
