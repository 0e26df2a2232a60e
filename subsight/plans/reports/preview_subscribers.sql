-- The five subscribers with the smallest keys.
SELECT * FROM subscribers ORDER BY subid LIMIT 5
