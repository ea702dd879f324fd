-- Patient-to-drug bridge: coded medication rows without the drug name.
SELECT CAST(seqn AS VARCHAR) AS patient_id,
       rxddrgid AS codigo_medicamento,
       CAST(CAST(rxduse AS VARCHAR) AS DECIMAL(3,0)) AS indicador_uso_medicamento_codigo,
       CAST(CAST(rxddays AS VARCHAR) AS DECIMAL(6,0)) AS dias_uso_reportados,
       extracted_at
FROM raw_medications
WHERE rxddrgid IS NOT NULL
