-- Typed extra-information rows.
SELECT CAST(seqn AS VARCHAR) AS patient_id,
       CAST(ultima_visita AS TIMESTAMP) AS ultima_visita_ts,
       CAST(estado_oncologico AS BOOLEAN) AS es_paciente_oncologico,
       extracted_at
FROM raw_extra_information
