-- Patient ids seen more than once in the latest demographic extract.
SELECT CAST(seqn AS VARCHAR) AS patient_id, COUNT(*) AS n_records
FROM raw_demographic
WHERE extracted_at = (SELECT MAX(extracted_at) FROM raw_demographic) AND seqn IS NOT NULL
GROUP BY seqn
HAVING COUNT(*) > 1
