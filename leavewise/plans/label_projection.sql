-- Every column but Exited, plus Exited as an integer label.
WITH c AS (SELECT DISTINCT * FROM bank_customers) SELECT * EXCLUDE (Exited), CAST(Exited AS INTEGER) AS label FROM c
