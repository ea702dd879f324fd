-- One name per drug code over all extracts: the smallest non-NULL name.
SELECT rxddrgid AS codigo_medicamento, MIN(rxddrug) AS nombre_medicamento
FROM raw_medications
WHERE rxddrgid IS NOT NULL
GROUP BY rxddrgid
