-- Subscribers per non-null plan type, ranked by count then name.
SELECT plan_type, count(*) AS subscriber_count,
       row_number() OVER (ORDER BY count(*) DESC, plan_type)::INT AS rank
FROM subscribers WHERE plan_type IS NOT NULL GROUP BY plan_type
