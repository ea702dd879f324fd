-- Staged last visit per patient row.
SELECT CAST(seqn AS VARCHAR) AS patient_id, CAST(ultima_visita AS TIMESTAMP) AS fecha_ultima_visita, extracted_at
FROM raw_extra_information
