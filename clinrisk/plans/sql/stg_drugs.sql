-- Drug catalogue per extract: smallest non-NULL name of each code, by code point.
SELECT rxddrgid AS codigo_medicamento, MIN(rxddrug) AS nombre_medicamento, extracted_at
FROM raw_medications
WHERE rxddrgid IS NOT NULL
GROUP BY rxddrgid, extracted_at
