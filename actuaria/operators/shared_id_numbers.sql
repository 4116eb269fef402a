-- Numbers used with two or more document types.
SELECT id_number, count(DISTINCT id_type) AS type_count, list_sort(list(DISTINCT id_type)) AS id_types, count(*) AS row_count
FROM claims WHERE id_number IS NOT NULL GROUP BY ALL HAVING count(DISTINCT id_type) >= 2
