-- Per activity day: rows, rows ingested more than two days later, largest delay.
SELECT date, count(*) AS rows,
       count(*) FILTER (WHERE (ingested_at::DATE - date) > 2) AS late_rows,
       max(ingested_at::DATE - date)::INT AS max_delay_days
FROM engagement GROUP BY date
