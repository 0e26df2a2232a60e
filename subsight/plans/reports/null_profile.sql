-- Missing values per column of every input table, with the table's row count.
WITH s AS (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM subscribers)
           ON COLUMNS(*) INTO NAME column_name VALUE null_count),
     r AS (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM service_records)
           ON COLUMNS(*) INTO NAME column_name VALUE null_count),
     e AS (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM engagement)
           ON COLUMNS(*) INTO NAME column_name VALUE null_count),
     a AS (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM ad_spend)
           ON COLUMNS(*) INTO NAME column_name VALUE null_count)
SELECT 'subscribers' AS table_name, column_name, null_count, (SELECT count(*) FROM subscribers) AS row_count FROM s
UNION ALL SELECT 'service_records', column_name, null_count, (SELECT count(*) FROM service_records) FROM r
UNION ALL SELECT 'engagement', column_name, null_count, (SELECT count(*) FROM engagement) FROM e
UNION ALL SELECT 'ad_spend', column_name, null_count, (SELECT count(*) FROM ad_spend) FROM a
