-- Per run and model, scores ingested more than one day after scoring, and their share.
WITH s AS (SELECT DISTINCT score_id, batch_id, model_name, scored_at, ingested_at FROM churn_scores)
SELECT batch_id, model_name, count(*) AS n,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(scored_at) > 86400000000) AS late,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(scored_at) > 86400000000) / count(*) AS late_share
FROM s GROUP BY ALL
