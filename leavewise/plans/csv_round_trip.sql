-- The labelled extract as written: export and re-read must give back the same rows.
SELECT * FROM bank_customers
