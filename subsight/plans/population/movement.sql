-- Monthly subscriber balance of the service population.
WITH status AS (
    SELECT * FROM service_records
    QUALIFY row_number() OVER (PARTITION BY subid ORDER BY payment_period DESC NULLS LAST, row_seq DESC) = 1
), people AS (
    SELECT date_trunc('month', account_creation_date)::DATE AS came,
           greatest(date_trunc('month', account_creation_date), date_trunc('month', cancel_date))::DATE AS went,
           cancel_date IS NOT NULL AS gone
    FROM status WHERE account_creation_date IS NOT NULL
), months AS (
    SELECT unnest(generate_series(min(came), max(greatest(came, went)), INTERVAL 1 MONTH))::DATE AS month FROM people
), counted AS (
    SELECT month, (SELECT count(*) FROM people WHERE came < month) - (SELECT count(*) FROM people WHERE gone AND went < month) AS opening,
           (SELECT count(*) FROM people WHERE came = month) AS joined,
           (SELECT count(*) FROM people WHERE gone AND went = month) AS cancelled
    FROM months
)
SELECT strftime(month, '%Y-%m') AS month, opening, joined, cancelled, opening + joined - cancelled AS closing,
       CASE WHEN opening + joined > 0 THEN cancelled / (opening + joined) END AS churn_rate
FROM counted
