-- Monthly loaded cancer diagnoses and distinct patients per hospital.
WITH lines AS (
  SELECT file_name, line_no, trim(line, E' \t\r\n') AS t FROM clinical_lines
  QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1
), records AS (
  SELECT json_extract_string(t, '$.patient_id') AS patient_id,
         json_extract_string(t, '$.hospital_id') AS hospital_id,
         json_extract_string(t, '$.disease') AS disease,
         json_extract_string(t, '$.diagnosis_date') AS date_text
  FROM lines WHERE json_valid(t) AND json_type(t) = 'OBJECT'
), dated AS (
  SELECT *, coalesce(CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE),
                     CAST(try_strptime(date_text, '%Y/%m/%d') AS DATE),
                     CAST(try_strptime(date_text, '%Y-%m-%dT%H:%M:%S') AS DATE)) AS diagnosis_date
  FROM records
)
SELECT hospital_id, CAST(date_trunc('month', diagnosis_date) AS DATE) AS month,
       count(*) AS cases, count(DISTINCT patient_id) AS patients
FROM dated
WHERE lower(disease) LIKE '%cancer' AND (date_text IS NULL OR diagnosis_date IS NOT NULL)
  AND hospital_id IS NOT NULL AND diagnosis_date IS NOT NULL
GROUP BY hospital_id, date_trunc('month', diagnosis_date)
