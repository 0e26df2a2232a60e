-- Subscribers from a paid channel that count toward acquisition cost.
WITH spend AS (
    SELECT strftime(date, '%B') AS month, channel, sum(spend) AS spend
    FROM ad_spend UNPIVOT INCLUDE NULLS (spend FOR channel IN (COLUMNS(* EXCLUDE (date))))
    GROUP BY 1, 2
), acquisitions AS (
    SELECT subid, strftime(account_creation_date, '%B') AS month, attribution_technical AS channel
    FROM subscribers
    WHERE attribution_technical IN (SELECT DISTINCT channel FROM spend)
      AND cancel_before_trial_end AND refund_after_trial_TF = false
)
SELECT * FROM acquisitions
