-- Billing records that contradict another record of the same subscriber.
WITH r AS (
    SELECT DISTINCT ON (row_seq) * FROM service_records
), shown AS (
    SELECT subid, row_seq, 'paid after cancellation' AS problem FROM r
    WHERE EXISTS (SELECT 1 FROM r o WHERE o.subid = r.subid AND o.cancel_date < r.last_payment)
    UNION ALL
    SELECT subid, row_seq, 'period skipped' FROM r
    WHERE payment_period > 0 AND NOT EXISTS (SELECT 1 FROM r o WHERE o.subid = r.subid AND o.payment_period = r.payment_period - 1)
    UNION ALL
    SELECT subid, row_seq, 'period repeated' FROM r
    WHERE EXISTS (SELECT 1 FROM r o WHERE o.subid = r.subid AND o.payment_period = r.payment_period AND o.row_seq < r.row_seq)
)
SELECT subid, problem, count(*) AS records, min(row_seq) AS first_row_seq FROM shown GROUP BY subid, problem
