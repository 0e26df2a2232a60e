-- Current status per subscriber: highest payment period (missing lowest), then highest row_seq.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY subid
                                 ORDER BY coalesce(payment_period, -2147483648) DESC, row_seq DESC) AS rn
    FROM service_records)
WHERE rn = 1
