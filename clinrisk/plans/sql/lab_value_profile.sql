-- Filled and missing counts, minimum, maximum and mean of each typed lab value, latest extract.
WITH labs AS (
    SELECT CAST(CAST(lbxglt AS VARCHAR) AS DECIMAL(6,1)) AS glucosa_plasmatica_mg_dl,
           CAST(CAST(lbxgh AS VARCHAR) AS DECIMAL(4,2)) AS hba1c_porcentaje,
           CAST(CAST(lbxscr AS VARCHAR) AS DECIMAL(5,2)) AS creatinina_mg_dl,
           CAST(CAST(lbxsbu AS VARCHAR) AS DECIMAL(5,1)) AS urea_mg_dl,
           CAST(CAST(lbxtc AS VARCHAR) AS DECIMAL(5,1)) AS colesterol_total_mg_dl,
           CAST(CAST(lbdhdd AS VARCHAR) AS DECIMAL(5,1)) AS colesterol_hdl_mg_dl,
           CAST(CAST(lbdldl AS VARCHAR) AS DECIMAL(5,1)) AS colesterol_ldl_mg_dl,
           CAST(CAST(lbxsnasi AS VARCHAR) AS DECIMAL(5,1)) AS sodio_mmol_l,
           CAST(CAST(lbxsksi AS VARCHAR) AS DECIMAL(5,1)) AS potasio_mmol_l,
           CAST(CAST(lbxhgb AS VARCHAR) AS DECIMAL(4,1)) AS hemoglobina_g_dl,
           CAST(CAST(lbxhct AS VARCHAR) AS DECIMAL(5,1)) AS hematocrito_porcentaje
    FROM raw_labs
    WHERE extracted_at = (SELECT MAX(extracted_at) FROM raw_labs)
), long AS (
    UNPIVOT labs ON COLUMNS(*) INTO NAME lab VALUE v
), filled AS (
    SELECT lab, COUNT(*) AS n_filled, MIN(CAST(v AS DOUBLE)) AS min_value, MAX(CAST(v AS DOUBLE)) AS max_value,
           AVG(CAST(v AS DOUBLE)) AS mean_value
    FROM long GROUP BY lab
), names AS (
    SELECT unnest(['glucosa_plasmatica_mg_dl', 'hba1c_porcentaje', 'creatinina_mg_dl', 'urea_mg_dl',
                   'colesterol_total_mg_dl', 'colesterol_hdl_mg_dl', 'colesterol_ldl_mg_dl', 'sodio_mmol_l',
                   'potasio_mmol_l', 'hemoglobina_g_dl', 'hematocrito_porcentaje']) AS lab
)
SELECT names.lab,
       CAST(COALESCE(n_filled, 0) AS BIGINT) AS n_filled,
       CAST((SELECT COUNT(*) FROM labs) - COALESCE(n_filled, 0) AS BIGINT) AS n_null,
       min_value, max_value, mean_value
FROM names LEFT JOIN filled USING (lab)
