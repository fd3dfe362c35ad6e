-- Five seeded stratified folds of the training split: hash rank within each class, modulo 5.
WITH c AS (SELECT DISTINCT CustomerId, CAST(Exited AS INTEGER) AS Exited FROM bank_customers),
q0 AS (SELECT count(*) AS n, sum(Exited) AS P, CAST(ceil(CAST(0.3 AS DOUBLE) * count(*)) AS BIGINT) AS h FROM c),
q1 AS (SELECT *, (2 * h * P + n) // (2 * n) AS hp, CAST(ceil(CAST(0.5 AS DOUBLE) * h) AS BIGINT) AS t FROM q0),
q AS (SELECT *, (2 * t * hp + h) // (2 * h) AS tp FROM q1),
r AS (
  SELECT c.*, row_number() OVER (PARTITION BY Exited ORDER BY
           CAST(('0x' || substr(md5('42:split:' || CAST(CustomerId AS VARCHAR)), 1, 15)) AS BIGINT), CustomerId) AS rk
  FROM c
), s AS (
  SELECT CustomerId, Exited,
         CASE WHEN rk > CASE WHEN Exited = 1 THEN hp ELSE h - hp END THEN 'train'
              WHEN rk <= CASE WHEN Exited = 1 THEN tp ELSE t - tp END THEN 'test' ELSE 'valid' END AS split
  FROM r, q
)
SELECT CustomerId, Exited,
       CAST((row_number() OVER (PARTITION BY Exited ORDER BY
         CAST(('0x' || substr(md5('42:fold:' || CAST(CustomerId AS VARCHAR)), 1, 15)) AS BIGINT), CustomerId) - 1) % 5 AS INTEGER) AS fold
FROM s WHERE split = 'train'
