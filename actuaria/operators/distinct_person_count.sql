-- Distinct people per report year, null parts included.
SELECT report_year, count(*) AS person_count
FROM (SELECT DISTINCT report_year, id_type, id_number FROM claims) GROUP BY ALL
