-- Acquisition cost per month and paid channel.
WITH first_rec AS (
    SELECT subid, strftime(account_creation_date, '%B') AS month FROM (
        SELECT *, row_number() OVER (PARTITION BY subid ORDER BY row_seq) AS rn FROM service_records)
    WHERE rn = 1
), service AS (
    SELECT month, count(*) AS service_subscribers FROM first_rec WHERE month IS NOT NULL GROUP BY month
), sample AS (
    SELECT strftime(account_creation_date, '%B') AS month, count(*) AS sample_subscribers
    FROM subscribers GROUP BY 1
), coverage AS (
    SELECT s.month, s.service_subscribers, coalesce(p.sample_subscribers, 0) AS sample_subscribers,
           coalesce(p.sample_subscribers, 0) / s.service_subscribers AS coverage
    FROM service s LEFT JOIN sample p ON p.month = s.month
), spend AS (
    SELECT strftime(date, '%B') AS month, channel, sum(spend) AS spend
    FROM ad_spend UNPIVOT INCLUDE NULLS (spend FOR channel IN (COLUMNS(* EXCLUDE (date))))
    GROUP BY 1, 2
), adjusted AS (
    SELECT a.month, a.channel, a.spend, c.coverage, a.spend * c.coverage AS adjusted_spend
    FROM spend a LEFT JOIN coverage c ON c.month = a.month
), acquisitions AS (
    SELECT subid, strftime(account_creation_date, '%B') AS month, attribution_technical AS channel
    FROM subscribers
    WHERE attribution_technical IN (SELECT DISTINCT channel FROM spend)
      AND cancel_before_trial_end AND refund_after_trial_TF = false
), cells AS (
    SELECT q.month, q.channel, q.acquisitions, a.adjusted_spend, a.adjusted_spend / q.acquisitions AS cac
    FROM (SELECT month, channel, count(*) AS acquisitions FROM acquisitions GROUP BY 1, 2) q
    LEFT JOIN adjusted a ON a.month = q.month AND a.channel = q.channel
)
SELECT * FROM cells
