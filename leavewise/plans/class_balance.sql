-- Customers per churn label.
WITH c AS (SELECT DISTINCT * FROM bank_customers) SELECT CAST(Exited AS INTEGER) AS Exited, count(*) AS n FROM c GROUP BY 1
