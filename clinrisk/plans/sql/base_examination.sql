-- Typed examination rows.
SELECT CAST(seqn AS VARCHAR) AS patient_id,
       CAST(CAST(bpxsy1 AS VARCHAR) AS DECIMAL(3,0)) AS tension_sistolica_1_mm_hg,
       CAST(CAST(bpxsy2 AS VARCHAR) AS DECIMAL(3,0)) AS tension_sistolica_2_mm_hg,
       CAST(CAST(bpxsy3 AS VARCHAR) AS DECIMAL(3,0)) AS tension_sistolica_3_mm_hg,
       CAST(CAST(bpxsy4 AS VARCHAR) AS DECIMAL(3,0)) AS tension_sistolica_4_mm_hg,
       CAST(CAST(bpxdi1 AS VARCHAR) AS DECIMAL(3,0)) AS tension_diastolica_1_mm_hg,
       CAST(CAST(bpxdi2 AS VARCHAR) AS DECIMAL(3,0)) AS tension_diastolica_2_mm_hg,
       CAST(CAST(bpxdi3 AS VARCHAR) AS DECIMAL(3,0)) AS tension_diastolica_3_mm_hg,
       CAST(CAST(bmxwt AS VARCHAR) AS DECIMAL(6,2)) AS peso_kg,
       CAST(CAST(bmxht AS VARCHAR) AS DECIMAL(5,2)) AS talla_cm,
       CAST(CAST(bmxbmi AS VARCHAR) AS DECIMAL(5,2)) AS imc,
       CAST(CAST(bmxwaist AS VARCHAR) AS DECIMAL(5,2)) AS cintura_cm,
       extracted_at
FROM raw_examination
