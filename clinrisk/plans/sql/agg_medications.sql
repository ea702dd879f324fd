-- Per patient, latest extract: coded rows and mean days rounded half away from zero to 6 decimals.
WITH meds AS (
    SELECT CAST(seqn AS VARCHAR) AS patient_id,
           CAST(CAST(CAST(rxddays AS VARCHAR) AS DECIMAL(6,0)) AS HUGEINT) AS days
    FROM raw_medications
    WHERE rxddrgid IS NOT NULL
      AND extracted_at = (SELECT MAX(extracted_at) FROM raw_medications)
), summed AS (
    SELECT patient_id, COUNT(*) AS n, SUM(days) AS s, COUNT(days) AS k FROM meds GROUP BY patient_id
)
SELECT patient_id,
       CAST(n AS BIGINT) AS num_medicamentos_activos,
       CAST(CAST(CASE WHEN k = 0 THEN NULL
                      WHEN s >= 0 THEN (s * 2000000 + k) // (2 * k)
                      ELSE -((-s * 2000000 + k) // (2 * k)) END AS DECIMAL(18,0))
            * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(12,6)) AS dias_medios_uso_reportados
FROM summed
