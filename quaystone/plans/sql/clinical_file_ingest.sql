-- Loaded cancer diagnoses: each line once, disease ending in 'cancer', dates normalized.
WITH lines AS (
  SELECT file_name, line_no, trim(line, E' \t\r\n') AS t FROM clinical_lines
  QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1
), records AS (
  SELECT file_name, line_no,
         json_extract_string(t, '$.patient_id') AS patient_id,
         json_extract_string(t, '$.hospital_id') AS hospital_id,
         json_extract_string(t, '$.diagnosis_code') AS diagnosis_code,
         json_extract_string(t, '$.disease') AS disease,
         json_extract_string(t, '$.diagnosis_date') AS date_text,
         json_extract_string(t, '$.treatment') AS treatment,
         json_extract_string(t, '$.doctor') AS doctor
  FROM lines WHERE json_valid(t) AND json_type(t) = 'OBJECT'
), dated AS (
  SELECT *, coalesce(CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE),
                     CAST(try_strptime(date_text, '%Y/%m/%d') AS DATE),
                     CAST(try_strptime(date_text, '%Y-%m-%dT%H:%M:%S') AS DATE)) AS diagnosis_date
  FROM records
)
SELECT file_name, line_no, patient_id, hospital_id, diagnosis_code, disease, diagnosis_date,
       treatment, doctor
FROM dated
WHERE lower(disease) LIKE '%cancer' AND (date_text IS NULL OR diagnosis_date IS NOT NULL)
