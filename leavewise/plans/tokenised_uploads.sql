-- Every non-blank upload line split on commas outside quotes, quotes removed, missing tokens as null.
WITH t AS (
  SELECT upload_id, line_no,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS f
  FROM csv_uploads WHERE line <> ''
)
SELECT upload_id, line_no, list_transform(f, lambda x: CASE WHEN x IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE x END) AS fields FROM t
