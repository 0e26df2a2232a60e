-- Engagement per payment period (missing as 0): rows, subscribers, mean usage.
SELECT coalesce(payment_period, 0) AS payment_period, count(*) AS rows,
       count(DISTINCT subid) AS subscribers,
       avg(coalesce(app_opens, 0)) AS mean_app_opens,
       avg(coalesce(num_videos_completed, 0)) AS mean_videos_completed
FROM engagement GROUP BY 1
