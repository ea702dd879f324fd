-- Typed questionnaire rows; codes are kept as given.
SELECT CAST(seqn AS VARCHAR) AS patient_id,
       CAST(CAST(bpq020 AS VARCHAR) AS DECIMAL(3,0)) AS hta_diagnosticada_codigo,
       CAST(CAST(bpq050a AS VARCHAR) AS DECIMAL(3,0)) AS hta_tratamiento_farmaco_codigo,
       CAST(CAST(diq010 AS VARCHAR) AS DECIMAL(3,0)) AS diabetes_diagnosticada_codigo,
       CAST(CAST(diq050 AS VARCHAR) AS DECIMAL(3,0)) AS diabetes_tratamiento_farmaco_codigo,
       CAST(CAST(smq020 AS VARCHAR) AS DECIMAL(3,0)) AS tabaquismo_vida_codigo,
       CAST(CAST(smq040 AS VARCHAR) AS DECIMAL(3,0)) AS tabaquismo_actual_codigo,
       CAST(CAST(alq160 AS VARCHAR) AS DECIMAL(3,0)) AS consumo_alcohol_frecuencia_codigo,
       CAST(CAST(mcq010 AS VARCHAR) AS DECIMAL(3,0)) AS cardiopatia_diagnosticada_codigo,
       CAST(CAST(mcq050 AS VARCHAR) AS DECIMAL(3,0)) AS asma_diagnosticada_codigo,
       CAST(CAST(mcq160a AS VARCHAR) AS DECIMAL(3,0)) AS epoc_u_otro_pulmonar_cronico_codigo,
       extracted_at
FROM raw_questionnaire
