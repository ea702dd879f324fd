-- Declared columns of the extra-information extracts, unchanged.
SELECT seqn, ultima_visita, estado_oncologico, extracted_at
FROM raw_extra_information
