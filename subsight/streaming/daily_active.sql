-- Per date: all rows, distinct subscribers, distinct subscribers with app opens.
SELECT date, count(*) AS rows, count(DISTINCT subid) AS subscribers,
       count(DISTINCT subid) FILTER (WHERE app_opens <> 0) AS active_subscribers
FROM engagement GROUP BY date
