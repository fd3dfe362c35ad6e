-- Request values of Geography and Gender never seen in training, with request and run counts.
WITH c AS (SELECT DISTINCT * FROM bank_customers), seen AS (
  SELECT DISTINCT 'Geography' AS feature, Geography AS value FROM c WHERE Geography IS NOT NULL
  UNION SELECT DISTINCT 'Gender', Gender FROM c WHERE Gender IS NOT NULL
), r AS (
  SELECT 'Geography' AS feature, Geography AS value, batch_id FROM scoring_requests
  UNION ALL SELECT 'Gender', Gender, batch_id FROM scoring_requests
)
SELECT feature, value, count(*) AS n, count(DISTINCT batch_id) AS batches
FROM r WHERE value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM seen WHERE seen.feature = r.feature AND seen.value = r.value)
GROUP BY ALL
