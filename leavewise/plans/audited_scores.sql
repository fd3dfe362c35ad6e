-- Every score with the customer data known when it was computed.
WITH s AS (SELECT DISTINCT score_id, batch_id, CustomerId, model_name, churn_proba, scored_at FROM churn_scores),
q AS (SELECT DISTINCT * EXCLUDE (channel) FROM scoring_requests),
c AS (SELECT DISTINCT * FROM bank_customers),
m AS (
  SELECT s.*, q.request_id, q.CreditScore AS q_CreditScore, q.Geography AS q_Geography, q.Gender AS q_Gender, q.Age AS q_Age, q.Tenure AS q_Tenure, q.Balance AS q_Balance, q.NumOfProducts AS q_NumOfProducts, q.HasCrCard AS q_HasCrCard, q.IsActiveMember AS q_IsActiveMember, q.EstimatedSalary AS q_EstimatedSalary
  FROM s LEFT JOIN q ON q.CustomerId = s.CustomerId AND q.received_at <= s.scored_at
  QUALIFY row_number() OVER (PARTITION BY s.score_id ORDER BY q.received_at DESC NULLS LAST, q.request_id DESC) = 1
)
SELECT m.score_id, m.batch_id, m.CustomerId, m.model_name, m.churn_proba,
       CASE WHEN request_id IS NOT NULL THEN 'request' WHEN c.CustomerId IS NOT NULL THEN 'extract' ELSE 'none' END AS source, request_id,
       CASE WHEN request_id IS NOT NULL THEN q_CreditScore ELSE c.CreditScore END AS CreditScore, CASE WHEN request_id IS NOT NULL THEN q_Geography ELSE c.Geography END AS Geography, CASE WHEN request_id IS NOT NULL THEN q_Gender ELSE c.Gender END AS Gender, CASE WHEN request_id IS NOT NULL THEN q_Age ELSE c.Age END AS Age, CASE WHEN request_id IS NOT NULL THEN q_Tenure ELSE c.Tenure END AS Tenure, CASE WHEN request_id IS NOT NULL THEN q_Balance ELSE c.Balance END AS Balance, CASE WHEN request_id IS NOT NULL THEN q_NumOfProducts ELSE c.NumOfProducts END AS NumOfProducts, CASE WHEN request_id IS NOT NULL THEN q_HasCrCard ELSE c.HasCrCard END AS HasCrCard, CASE WHEN request_id IS NOT NULL THEN q_IsActiveMember ELSE c.IsActiveMember END AS IsActiveMember, CASE WHEN request_id IS NOT NULL THEN q_EstimatedSalary ELSE c.EstimatedSalary END AS EstimatedSalary
FROM m LEFT JOIN c ON c.CustomerId = m.CustomerId
