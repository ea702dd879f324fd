-- Typed laboratory rows.
SELECT CAST(seqn AS VARCHAR) AS patient_id,
       CAST(CAST(lbxglt AS VARCHAR) AS DECIMAL(6,1)) AS glucosa_plasmatica_mg_dl,
       CAST(CAST(lbxgh AS VARCHAR) AS DECIMAL(4,2)) AS hba1c_porcentaje,
       CAST(CAST(lbxscr AS VARCHAR) AS DECIMAL(5,2)) AS creatinina_mg_dl,
       CAST(CAST(lbxsbu AS VARCHAR) AS DECIMAL(5,1)) AS urea_mg_dl,
       CAST(CAST(lbxtc AS VARCHAR) AS DECIMAL(5,1)) AS colesterol_total_mg_dl,
       CAST(CAST(lbdhdd AS VARCHAR) AS DECIMAL(5,1)) AS colesterol_hdl_mg_dl,
       CAST(CAST(lbdldl AS VARCHAR) AS DECIMAL(5,1)) AS colesterol_ldl_mg_dl,
       CAST(CAST(lbxsnasi AS VARCHAR) AS DECIMAL(5,1)) AS sodio_mmol_l,
       CAST(CAST(lbxsksi AS VARCHAR) AS DECIMAL(5,1)) AS potasio_mmol_l,
       CAST(CAST(lbxhgb AS VARCHAR) AS DECIMAL(4,1)) AS hemoglobina_g_dl,
       CAST(CAST(lbxhct AS VARCHAR) AS DECIMAL(5,1)) AS hematocrito_porcentaje,
       extracted_at
FROM raw_labs
