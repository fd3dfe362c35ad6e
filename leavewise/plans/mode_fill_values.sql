-- Most frequent stored value of each categorical feature, smallest on ties.
WITH c AS (SELECT DISTINCT * FROM bank_customers), l AS (
  SELECT 'Geography' AS feature, Geography AS value FROM c UNION ALL SELECT 'Gender', Gender FROM c
), g AS (SELECT feature, value, count(*) AS k FROM l WHERE value IS NOT NULL GROUP BY ALL)
SELECT feature, value AS fill_value FROM g QUALIFY row_number() OVER (PARTITION BY feature ORDER BY k DESC, value) = 1
