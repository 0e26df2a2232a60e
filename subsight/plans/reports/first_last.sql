-- First and last activity date per subscriber, span, distinct dates, month names.
SELECT subid, min(date) AS first_date, max(date) AS last_date,
       (max(date) - min(date) + 1)::INT AS span_days, count(DISTINCT date) AS active_dates,
       strftime(min(date), '%B') AS start_month, strftime(max(date), '%B') AS end_month
FROM engagement GROUP BY subid
