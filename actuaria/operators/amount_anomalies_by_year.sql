-- Missing, zero and negative amounts per report year.
SELECT report_year, count(*) AS rows, count(*) FILTER (WHERE amount IS NULL) AS null_amount_rows,
  count(*) FILTER (WHERE amount = 0) AS zero_rows, count(*) FILTER (WHERE amount < 0) AS negative_rows,
  CAST(sum(amount) FILTER (WHERE amount < 0) AS DECIMAL(28,2)) AS negative_total,
  CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM claims GROUP BY ALL
