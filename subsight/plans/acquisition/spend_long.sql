-- Spend sheet in long form: month name, channel column, summed spend.
WITH spend AS (
    SELECT strftime(date, '%B') AS month, channel, sum(spend) AS spend
    FROM ad_spend UNPIVOT INCLUDE NULLS (spend FOR channel IN (COLUMNS(* EXCLUDE (date))))
    GROUP BY 1, 2
)
SELECT month, channel, spend FROM spend
