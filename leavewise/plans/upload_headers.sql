-- Per upload, the header's missing required names and all its names, each sorted.
WITH h AS (
  SELECT upload_id,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS names
  FROM csv_uploads WHERE line_no = 1
), m AS (
  SELECT upload_id, names,
         list_sort(list_filter(['RowNumber', 'CustomerId', 'Surname', 'CreditScore', 'Geography', 'Gender', 'Age',
                                'Tenure', 'Balance', 'NumOfProducts', 'HasCrCard', 'IsActiveMember', 'EstimatedSalary',
                                'Exited'], lambda r: NOT list_contains(names, r))) AS missing
  FROM h
)
SELECT upload_id, len(missing) = 0 AS accepted, missing, list_sort(list_distinct(names)) AS found FROM m
