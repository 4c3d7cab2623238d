-- What became of every line of each clinical file.
WITH lines AS (
  SELECT file_name, trim(line, E' \t\r\n') AS t FROM clinical_lines
  QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1
), read AS (
  SELECT file_name, coalesce(json_valid(t) AND json_type(CASE WHEN json_valid(t) THEN t END) = 'OBJECT',
                             false) AS is_object,
         CASE WHEN json_valid(t) THEN t END AS t
  FROM lines
), judged AS (
  SELECT file_name, is_object,
         coalesce(lower(json_extract_string(t, '$.disease')) LIKE '%cancer', false) AS cancer,
         json_extract_string(t, '$.diagnosis_date') AS d
  FROM read
), dated AS (
  SELECT *, d IS NOT NULL AND coalesce(try_strptime(d, '%Y-%m-%d'), try_strptime(d, '%Y/%m/%d'),
                                       try_strptime(d, '%Y-%m-%dT%H:%M:%S')) IS NULL AS bad
  FROM judged
)
SELECT file_name, count(*) AS lines, count(*) FILTER (NOT is_object) AS unreadable,
       count(*) FILTER (is_object AND NOT cancer) AS passed_over,
       count(*) FILTER (is_object AND cancer AND bad) AS bad_date,
       count(*) FILTER (is_object AND cancer AND NOT bad) AS loaded
FROM dated GROUP BY file_name
