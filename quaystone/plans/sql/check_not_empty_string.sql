-- Diagnosis codes whose treatment is blank once trimmed.
SELECT * FROM diagnosis_codes WHERE trim(treatment) = ''
