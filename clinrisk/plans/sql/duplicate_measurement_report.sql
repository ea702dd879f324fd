-- Patients with several vitals or lab rows in the latest extract: rows and distinct rows.
WITH vitals AS (
    SELECT CAST(seqn AS VARCHAR) AS patient_id, bpxsy1, bpxsy2, bpxsy3, bpxsy4, bpxdi1, bpxdi2, bpxdi3,
           bmxwt, bmxht, bmxbmi, bmxwaist
    FROM raw_examination
    WHERE extracted_at = (SELECT MAX(extracted_at) FROM raw_examination) AND seqn IS NOT NULL
), labs AS (
    SELECT CAST(seqn AS VARCHAR) AS patient_id, lbxglt, lbxgh, lbxscr, lbxsbu, lbxtc, lbdhdd, lbdldl,
           lbxsnasi, lbxsksi, lbxhgb, lbxhct
    FROM raw_labs
    WHERE extracted_at = (SELECT MAX(extracted_at) FROM raw_labs) AND seqn IS NOT NULL
), v AS (
    SELECT patient_id, COUNT(*) AS n_rows FROM vitals GROUP BY patient_id HAVING COUNT(*) > 1
), vd AS (
    SELECT patient_id, COUNT(*) AS n_distinct FROM (SELECT DISTINCT * FROM vitals) GROUP BY patient_id
), l AS (
    SELECT patient_id, COUNT(*) AS n_rows FROM labs GROUP BY patient_id HAVING COUNT(*) > 1
), ld AS (
    SELECT patient_id, COUNT(*) AS n_distinct FROM (SELECT DISTINCT * FROM labs) GROUP BY patient_id
)
SELECT 'vitals' AS source, v.patient_id, v.n_rows, vd.n_distinct FROM v JOIN vd USING (patient_id)
UNION ALL
SELECT 'labs' AS source, l.patient_id, l.n_rows, ld.n_distinct FROM l JOIN ld USING (patient_id)
