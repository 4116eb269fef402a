-- Rows per report year and person.
SELECT report_year, id_type, id_number, count(*) AS row_count FROM claims GROUP BY ALL
