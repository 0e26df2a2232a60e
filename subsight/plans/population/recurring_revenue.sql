-- Revenue of payments that each cover four months, and its change from month to month.
WITH covered AS (
    SELECT subid, (date_trunc('month', last_payment) + to_months(k.later::INTEGER))::DATE AS month,
           CASE WHEN isnan(revenue_net_1month) THEN 0 ELSE coalesce(revenue_net_1month, 0) END AS revenue
    FROM service_records, (SELECT unnest([0, 1, 2, 3]) AS later) k
    WHERE last_payment IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subid, month ORDER BY last_payment DESC, row_seq DESC) = 1
), months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM covered
), pairs AS (
    SELECT coalesce(n.month, (b.month + INTERVAL 1 MONTH)::DATE) AS month, n.revenue AS now, b.revenue AS before
    FROM covered n FULL JOIN covered b ON b.subid = n.subid AND b.month + INTERVAL 1 MONTH = n.month
)
SELECT strftime(m.month, '%Y-%m') AS month, count(now) AS payers, round(coalesce(sum(now), 0), 2) AS revenue,
       round(coalesce(sum(now) FILTER (WHERE before IS NULL), 0), 2) AS gained,
       round(coalesce(sum(before) FILTER (WHERE now IS NULL), 0), 2) AS lost,
       round(coalesce(sum(now - before), 0), 2) AS changed
FROM months m LEFT JOIN pairs p ON p.month = m.month
GROUP BY m.month
