-- Each subscriber's service record with the lowest row_seq.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY subid ORDER BY row_seq) AS rn FROM service_records)
WHERE rn = 1
