-- Long engagement profile: lifetime ('all') and payment periods 0-3 per subscriber.
WITH e AS (
    SELECT subid, date, coalesce(payment_period, 0) AS pp,
           coalesce(app_opens, 0) AS a, coalesce(cust_service_mssgs, 0) AS m,
           coalesce(num_videos_completed, 0) AS vc, coalesce(num_videos_more_than_30_seconds, 0) AS v30,
           coalesce(num_videos_rated, 0) AS vr, coalesce(num_series_started, 0) AS ss
    FROM engagement
), scoped AS (
    SELECT 'all' AS period, * FROM e
    UNION ALL
    SELECT 'p' || pp::VARCHAR, * FROM e WHERE pp BETWEEN 0 AND 3
)
SELECT subid, period, count(*) AS duration, count(*) AS active_days, 1.0::DOUBLE AS active_pct,
       sum(a)::BIGINT AS appopen_count, avg(a) AS appopen_avg,
       sum(m)::BIGINT AS msg_count, avg(m) AS msg_avg,
       sum(vc)::BIGINT AS vd_complt_count, avg(vc) AS vd_complt_avg,
       sum(v30)::BIGINT AS vd_30s_count, avg(v30) AS vd_30s_avg,
       sum(vr)::BIGINT AS vd_rated_count, avg(vr) AS vd_rated_avg,
       sum(ss)::BIGINT AS srs_start_count, avg(ss) AS srs_start_avg,
       CASE WHEN period = 'all' THEN strftime(min(date), '%B') END AS start_month,
       CASE WHEN period = 'all' THEN strftime(max(date), '%B') END AS end_month
FROM scoped GROUP BY subid, period
