-- Typed medication rows; drug name and code pass through unchanged.
SELECT CAST(seqn AS VARCHAR) AS patient_id,
       CAST(CAST(rxduse AS VARCHAR) AS DECIMAL(3,0)) AS indicador_uso_medicamento_codigo,
       rxddrug AS nombre_medicamento,
       rxddrgid AS codigo_medicamento,
       CAST(CAST(rxddays AS VARCHAR) AS DECIMAL(6,0)) AS dias_uso_reportados,
       extracted_at
FROM raw_medications
