-- Insurer codes with several names.
SELECT insurer_code, count(DISTINCT insurer_name) AS name_count, list_sort(list(DISTINCT insurer_name)) AS names
FROM claims WHERE insurer_code IS NOT NULL AND insurer_name IS NOT NULL GROUP BY ALL HAVING count(DISTINCT insurer_name) >= 2
