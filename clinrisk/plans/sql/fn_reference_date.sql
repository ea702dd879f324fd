-- Reference date per row of the latest extract: the visit date, else the run date 2025-08-15.
SELECT CAST(seqn AS VARCHAR) AS patient_id,
       COALESCE(CAST(ultima_visita AS DATE), DATE '2025-08-15') AS fecha_referencia
FROM raw_extra_information
WHERE extracted_at = (SELECT MAX(extracted_at) FROM raw_extra_information)
