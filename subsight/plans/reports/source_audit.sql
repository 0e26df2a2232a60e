-- Which tables know each subscriber, and whether sign-up dates agree.
WITH first_rec AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY subid ORDER BY row_seq) AS rn FROM service_records)
    WHERE rn = 1
), subs AS (
    SELECT subid, min(account_creation_date) AS created FROM subscribers GROUP BY subid
), service AS (
    SELECT subid, count(DISTINCT row_seq) AS n FROM service_records GROUP BY subid
), engaged AS (
    SELECT subid, count(*) AS n FROM engagement GROUP BY subid
), ids AS (
    SELECT subid FROM subs UNION SELECT subid FROM service UNION SELECT subid FROM engaged
)
SELECT i.subid, s.subid IS NOT NULL AS in_subscribers, coalesce(r.n, 0) AS service_rows,
       coalesce(e.n, 0) AS engagement_rows,
       s.subid IS NOT NULL AND r.subid IS NOT NULL AND e.subid IS NOT NULL AS in_modelling_base,
       s.created = f.account_creation_date AS creation_date_agrees
FROM ids i LEFT JOIN subs s ON s.subid = i.subid LEFT JOIN service r ON r.subid = i.subid
LEFT JOIN engaged e ON e.subid = i.subid LEFT JOIN first_rec f ON f.subid = i.subid
