-- Rows per report year and UTC load year.
SELECT report_year, year(timezone('UTC', loaded_at)) AS load_year, count(*) AS row_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM claims GROUP BY ALL
