-- Every parsed clinical record once, with the lookup's disease, treatment and doctor.
WITH lines AS (
  SELECT file_name, line_no, trim(line, E' \t\r\n') AS t FROM clinical_lines
  QUALIFY row_number() OVER (PARTITION BY file_name, line_no) = 1
), records AS (
  SELECT file_name, line_no, json_extract_string(t, '$.patient_id') AS patient_id,
         json_extract_string(t, '$.diagnosis_code') AS diagnosis_code
  FROM lines WHERE json_valid(t) AND json_type(t) = 'OBJECT'
)
SELECT r.file_name, r.line_no, r.patient_id, r.diagnosis_code,
       CASE WHEN c.diagnosis_code IS NULL THEN 'Unknown' ELSE c.disease END AS lookup_disease,
       CASE WHEN c.diagnosis_code IS NULL THEN 'Unknown' ELSE c.treatment END AS lookup_treatment,
       CASE WHEN c.diagnosis_code IS NULL THEN 'Unknown' ELSE c.doctor END AS lookup_doctor
FROM records r LEFT JOIN diagnosis_codes c ON r.diagnosis_code = c.diagnosis_code
