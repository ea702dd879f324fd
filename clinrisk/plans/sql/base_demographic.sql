-- Typed demographic rows: every raw row, doubles read through their shortest text.
SELECT CAST(seqn AS VARCHAR) AS patient_id,
       CAST(CAST(riagendr AS VARCHAR) AS DECIMAL(3,0)) AS sexo_biologico_codigo,
       CAST(CAST(ridageyr AS VARCHAR) AS DECIMAL(3,0)) AS edad_anios,
       CAST(CAST(dmdeduc2 AS VARCHAR) AS DECIMAL(3,0)) AS nivel_educativo_codigo,
       CAST(CAST(dmdmartl AS VARCHAR) AS DECIMAL(3,0)) AS estado_civil_codigo,
       CAST(CAST(ridexprg AS VARCHAR) AS DECIMAL(3,0)) AS embarazo_estado_codigo,
       CAST(CAST(sialang AS VARCHAR) AS DECIMAL(3,0)) AS idioma_entrevista_codigo,
       extracted_at
FROM raw_demographic
