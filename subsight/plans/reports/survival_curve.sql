-- Kaplan-Meier survival per plan, subscribers observed until the end of July 2024.
WITH times AS (
    SELECT plan_type, creation_until_cancel_days IS NOT NULL AS ended,
           coalesce(floor(creation_until_cancel_days)::BIGINT,
                    date_diff('day', account_creation_date::DATE, DATE '2024-07-31')) AS day
    FROM subscribers
), ends AS (
    SELECT plan_type, day, count(*) AS cancelled FROM times WHERE ended AND day >= 0 GROUP BY plan_type, day
), risk AS (
    SELECT e.plan_type, e.day, e.cancelled, count(*) AS at_risk
    FROM ends e JOIN times t ON t.plan_type IS NOT DISTINCT FROM e.plan_type AND t.day >= e.day
    GROUP BY e.plan_type, e.day, e.cancelled
)
SELECT plan_type, day, at_risk, cancelled,
       product(1 - cancelled / at_risk) OVER (PARTITION BY plan_type ORDER BY day) AS survival
FROM risk
