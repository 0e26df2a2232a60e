-- Rows and columns of each input table.
SELECT 'subscribers' AS table_name, count(*) AS row_count, 29 AS column_count FROM subscribers
UNION ALL SELECT 'service_records', count(*), 13 FROM service_records
UNION ALL SELECT 'engagement', count(*), 10 FROM engagement
UNION ALL SELECT 'ad_spend', count(*), 9 FROM ad_spend
