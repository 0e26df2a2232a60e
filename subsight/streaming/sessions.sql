-- Usage sessions: runs of activity dates at most three days apart, per subscriber.
WITH days AS (
    SELECT subid, date, count(*) AS rows FROM engagement GROUP BY subid, date
), marked AS (
    SELECT *, CASE WHEN lag(date) OVER (PARTITION BY subid ORDER BY date) IS NULL
                     OR date - lag(date) OVER (PARTITION BY subid ORDER BY date) > 3 THEN 1 ELSE 0 END AS start
    FROM days
), numbered AS (
    SELECT *, sum(start) OVER (PARTITION BY subid ORDER BY date) AS session FROM marked
)
SELECT subid, min(date) AS session_start, max(date) AS session_end, count(*) AS active_dates,
       sum(rows)::BIGINT AS rows
FROM numbered GROUP BY subid, session
