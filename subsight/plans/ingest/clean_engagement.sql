-- Distinct valid engagement rows: subid and date present, no negative measure.
SELECT DISTINCT * FROM engagement
WHERE subid IS NOT NULL AND date IS NOT NULL
  AND coalesce(app_opens >= 0, true) AND coalesce(cust_service_mssgs >= 0, true)
  AND coalesce(num_videos_completed >= 0, true) AND coalesce(num_videos_more_than_30_seconds >= 0, true)
  AND coalesce(num_videos_rated >= 0, true) AND coalesce(num_series_started >= 0, true)
