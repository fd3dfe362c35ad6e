-- Typed training rows of accepted uploads: header-matched, missing tokens as null, every field parsed.
WITH lines AS (
  SELECT upload_id, line_no, line, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS parts
  FROM csv_uploads
), h AS (
  SELECT upload_id, parts AS names FROM lines WHERE line_no = 1
), acc AS (
  SELECT * FROM h WHERE len(list_filter(['RowNumber', 'CustomerId', 'Surname', 'CreditScore', 'Geography', 'Gender', 'Age', 'Tenure', 'Balance', 'NumOfProducts', 'HasCrCard', 'IsActiveMember', 'EstimatedSalary', 'Exited'], lambda r: NOT list_contains(names, r))) = 0
), d AS (
  SELECT l.upload_id, l.line_no, acc.names,
         list_transform(l.parts, lambda x: CASE WHEN x IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE x END) AS f
  FROM lines l JOIN acc USING (upload_id) WHERE l.line_no > 1 AND l.line <> ''
), r AS (
  SELECT upload_id, line_no, len(f) = len(names) AS count_ok,
         f[list_position(names, 'RowNumber')] AS "r_RowNumber",
         f[list_position(names, 'CustomerId')] AS "r_CustomerId",
         f[list_position(names, 'Surname')] AS "r_Surname",
         f[list_position(names, 'CreditScore')] AS "r_CreditScore",
         f[list_position(names, 'Geography')] AS "r_Geography",
         f[list_position(names, 'Gender')] AS "r_Gender",
         f[list_position(names, 'Age')] AS "r_Age",
         f[list_position(names, 'Tenure')] AS "r_Tenure",
         f[list_position(names, 'Balance')] AS "r_Balance",
         f[list_position(names, 'NumOfProducts')] AS "r_NumOfProducts",
         f[list_position(names, 'HasCrCard')] AS "r_HasCrCard",
         f[list_position(names, 'IsActiveMember')] AS "r_IsActiveMember",
         f[list_position(names, 'EstimatedSalary')] AS "r_EstimatedSalary",
         f[list_position(names, 'Exited')] AS "r_Exited"
  FROM d
), v AS (
  SELECT *,
         TRY_CAST(CASE WHEN regexp_full_match("r_RowNumber", '[+-]?[0-9]+') THEN "r_RowNumber" END AS BIGINT) AS "RowNumber",
         TRY_CAST(CASE WHEN regexp_full_match("r_CustomerId", '[+-]?[0-9]+') THEN "r_CustomerId" END AS BIGINT) AS "CustomerId",
         "r_Surname" AS "Surname",
         TRY_CAST(CASE WHEN regexp_full_match("r_CreditScore", '[+-]?[0-9]+') THEN "r_CreditScore" END AS BIGINT) AS "CreditScore",
         "r_Geography" AS "Geography",
         "r_Gender" AS "Gender",
         TRY_CAST(CASE WHEN regexp_full_match("r_Age", '[+-]?[0-9]+') THEN "r_Age" END AS BIGINT) AS "Age",
         TRY_CAST(CASE WHEN regexp_full_match("r_Tenure", '[+-]?[0-9]+') THEN "r_Tenure" END AS BIGINT) AS "Tenure",
         TRY_CAST(CASE WHEN regexp_full_match("r_Balance", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN "r_Balance" END AS DOUBLE) AS "Balance",
         TRY_CAST(CASE WHEN regexp_full_match("r_NumOfProducts", '[+-]?[0-9]+') THEN "r_NumOfProducts" END AS INTEGER) AS "NumOfProducts",
         TRY_CAST(CASE WHEN regexp_full_match("r_HasCrCard", '[+-]?[0-9]+') THEN "r_HasCrCard" END AS INTEGER) AS "HasCrCard",
         TRY_CAST(CASE WHEN regexp_full_match("r_IsActiveMember", '[+-]?[0-9]+') THEN "r_IsActiveMember" END AS BIGINT) AS "IsActiveMember",
         TRY_CAST(CASE WHEN regexp_full_match("r_EstimatedSalary", '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN "r_EstimatedSalary" END AS DOUBLE) AS "EstimatedSalary",
         TRY_CAST(CASE WHEN regexp_full_match("r_Exited", '[+-]?[0-9]+') THEN "r_Exited" END AS INTEGER) AS "Exited"
  FROM r
)
SELECT upload_id, CAST(line_no AS INTEGER) AS line_no, "RowNumber", "CustomerId", "Surname", "CreditScore", "Geography", "Gender", "Age", "Tenure", "Balance", "NumOfProducts", "HasCrCard", "IsActiveMember", "EstimatedSalary", "Exited"
FROM v WHERE count_ok AND ("r_RowNumber" IS NULL OR "RowNumber" IS NOT NULL) AND ("r_CustomerId" IS NULL OR "CustomerId" IS NOT NULL) AND ("r_CreditScore" IS NULL OR "CreditScore" IS NOT NULL) AND ("r_Age" IS NULL OR "Age" IS NOT NULL) AND ("r_Tenure" IS NULL OR "Tenure" IS NOT NULL) AND ("r_Balance" IS NULL OR "Balance" IS NOT NULL) AND ("r_NumOfProducts" IS NULL OR "NumOfProducts" IS NOT NULL) AND ("r_HasCrCard" IS NULL OR "HasCrCard" IS NOT NULL) AND ("r_IsActiveMember" IS NULL OR "IsActiveMember" IS NOT NULL) AND ("r_EstimatedSalary" IS NULL OR "EstimatedSalary" IS NOT NULL) AND "Exited" IN (0, 1)
