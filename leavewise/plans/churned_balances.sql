-- Non-missing balances of customers who left.
WITH c AS (SELECT DISTINCT * FROM bank_customers) SELECT CustomerId, Balance AS value FROM c WHERE Exited = 1 AND Balance IS NOT NULL AND NOT isnan(Balance)
