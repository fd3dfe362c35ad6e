-- Scoring requests without RowNumber, CustomerId and Surname.
SELECT * EXCLUDE (CustomerId, Surname) FROM scoring_requests
