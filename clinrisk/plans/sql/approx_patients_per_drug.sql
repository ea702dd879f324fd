-- Exact distinct patients per drug code over all extracts; the estimate must be within 5% of it.
SELECT rxddrgid AS codigo_medicamento, CAST(COUNT(DISTINCT seqn) AS DOUBLE) AS patients_est
FROM raw_medications
WHERE rxddrgid IS NOT NULL
GROUP BY rxddrgid
