-- Net revenue and paying subscribers per plan type and sign-up month.
SELECT plan_type, strftime(account_creation_date, '%Y-%m') AS month, count(*) AS subscribers,
       count(*) FILTER (WHERE paid_TF) AS paid, sum(revenue_net) AS revenue_net_sum,
       count(*) FILTER (WHERE revenue_net IS NULL) AS revenue_missing
FROM subscribers GROUP BY ALL
