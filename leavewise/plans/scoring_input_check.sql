-- Manifest columns with role, presence in the scoring requests, and rows lacking them.
SELECT * FROM (VALUES
  ('Exited', 'target', false, false, CAST(NULL AS BIGINT)),
  ('RowNumber', 'drop', false, false, NULL),
  ('CustomerId', 'drop', true, false, (SELECT count(*) FILTER (WHERE CustomerId IS NULL) FROM scoring_requests)),
  ('Surname', 'drop', true, false, (SELECT count(*) FILTER (WHERE Surname IS NULL) FROM scoring_requests)),
  ('Geography', 'categorical', true, true, (SELECT count(*) FILTER (WHERE Geography IS NULL) FROM scoring_requests)),
  ('Gender', 'categorical', true, true, (SELECT count(*) FILTER (WHERE Gender IS NULL) FROM scoring_requests)),
  ('CreditScore', 'numeric', true, true, (SELECT count(*) FILTER (WHERE CreditScore IS NULL) FROM scoring_requests)),
  ('Age', 'numeric', true, true, (SELECT count(*) FILTER (WHERE Age IS NULL) FROM scoring_requests)),
  ('Tenure', 'numeric', true, true, (SELECT count(*) FILTER (WHERE Tenure IS NULL) FROM scoring_requests)),
  ('Balance', 'numeric', true, true, (SELECT count(*) FILTER (WHERE Balance IS NULL OR isnan(Balance)) FROM scoring_requests)),
  ('NumOfProducts', 'numeric', true, true, (SELECT count(*) FILTER (WHERE NumOfProducts IS NULL) FROM scoring_requests)),
  ('HasCrCard', 'numeric', true, true, (SELECT count(*) FILTER (WHERE HasCrCard IS NULL) FROM scoring_requests)),
  ('IsActiveMember', 'numeric', true, true, (SELECT count(*) FILTER (WHERE IsActiveMember IS NULL) FROM scoring_requests)),
  ('EstimatedSalary', 'numeric', true, true,
   (SELECT count(*) FILTER (WHERE EstimatedSalary IS NULL OR isnan(EstimatedSalary)) FROM scoring_requests))
) t("column", role, present, required, missing_rows)
