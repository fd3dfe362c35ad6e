-- Class-balanced weights n / (2 * n_class) per label.
WITH c AS (SELECT DISTINCT * FROM bank_customers) SELECT CAST(Exited AS INTEGER) AS Exited, count(*) AS n_class,
       (SELECT count(*) FROM c) / (2.0 * count(*)) AS weight FROM c GROUP BY 1
