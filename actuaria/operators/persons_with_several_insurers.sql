-- People with two or more insurers in a report year.
SELECT report_year, id_type, id_number, count(DISTINCT insurer_code) AS insurer_count,
  list_sort(list(DISTINCT insurer_code)) AS insurer_codes
FROM claims WHERE insurer_code IS NOT NULL GROUP BY ALL HAVING count(DISTINCT insurer_code) >= 2
