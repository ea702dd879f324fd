-- Staged patients of the latest extract whose decoded sex is NULL.
SELECT * FROM (
    SELECT CAST(seqn AS VARCHAR) AS patient_id,
           CASE CAST(CAST(riagendr AS VARCHAR) AS DECIMAL(3,0)) WHEN 1 THEN 'M' WHEN 2 THEN 'F' END AS sexo,
           CAST(CAST(ridageyr AS VARCHAR) AS DECIMAL(3,0)) AS edad_anios,
           CAST(CAST(dmdeduc2 AS VARCHAR) AS DECIMAL(3,0)) AS nivel_educativo_codigo,
           CAST(CAST(dmdmartl AS VARCHAR) AS DECIMAL(3,0)) AS estado_civil_codigo,
           CAST(CAST(ridexprg AS VARCHAR) AS DECIMAL(3,0)) AS embarazo_estado_codigo,
           CAST(CAST(sialang AS VARCHAR) AS DECIMAL(3,0)) AS idioma_entrevista_codigo,
           extracted_at
    FROM raw_demographic
    WHERE extracted_at = (SELECT MAX(extracted_at) FROM raw_demographic)
) WHERE sexo IS NULL
