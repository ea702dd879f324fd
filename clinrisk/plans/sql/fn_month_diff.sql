-- Calendar-month boundaries from each last visit of the latest extract to 2025-08-15.
SELECT CAST(seqn AS VARCHAR) AS patient_id,
       CAST(ultima_visita AS TIMESTAMP) AS fecha_ultima_visita,
       CAST((2025 - year(ultima_visita)) * 12 + 8 - month(ultima_visita) AS INTEGER) AS meses_desde_visita
FROM raw_extra_information
WHERE extracted_at = (SELECT MAX(extracted_at) FROM raw_extra_information)
