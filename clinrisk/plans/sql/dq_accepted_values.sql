-- Raw sex codes other than 1 and 2 in the latest demographic extract.
SELECT CAST(CAST(riagendr AS VARCHAR) AS DECIMAL(3,0)) AS value, COUNT(*) AS n_records
FROM raw_demographic
WHERE extracted_at = (SELECT MAX(extracted_at) FROM raw_demographic)
  AND riagendr IS NOT NULL AND CAST(CAST(riagendr AS VARCHAR) AS DECIMAL(3,0)) NOT IN (1, 2)
GROUP BY 1
