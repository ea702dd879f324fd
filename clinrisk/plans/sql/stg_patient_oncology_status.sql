-- Staged oncology flag per patient row.
SELECT CAST(seqn AS VARCHAR) AS patient_id, CAST(estado_oncologico AS BOOLEAN) AS es_paciente_oncologico, extracted_at
FROM raw_extra_information
