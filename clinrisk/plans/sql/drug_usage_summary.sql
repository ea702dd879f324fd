-- Per drug code in the latest medication extract: catalogue name, rows, patients and mean days.
WITH latest AS (
    SELECT * FROM raw_medications WHERE extracted_at = (SELECT MAX(extracted_at) FROM raw_medications)
)
SELECT rxddrgid AS codigo_medicamento,
       MIN(rxddrug) AS nombre_medicamento,
       COUNT(*) AS n_rows,
       COUNT(DISTINCT seqn) AS patients,
       AVG(CAST(CAST(CAST(rxddays AS VARCHAR) AS DECIMAL(6,0)) AS DOUBLE)) AS dias_medios
FROM latest
WHERE rxddrgid IS NOT NULL
GROUP BY rxddrgid
