-- Row, null and distinct counts per column.
SELECT 'claim_id' AS column_name, count(*) AS row_count, count(*) - count(claim_id) AS null_count, count(DISTINCT claim_id) AS distinct_count FROM claims
UNION ALL SELECT 'report_year' AS column_name, count(*) AS row_count, count(*) - count(report_year) AS null_count, count(DISTINCT report_year) AS distinct_count FROM claims
UNION ALL SELECT 'service_date' AS column_name, count(*) AS row_count, count(*) - count(service_date) AS null_count, count(DISTINCT service_date) AS distinct_count FROM claims
UNION ALL SELECT 'id_type' AS column_name, count(*) AS row_count, count(*) - count(id_type) AS null_count, count(DISTINCT id_type) AS distinct_count FROM claims
UNION ALL SELECT 'id_number' AS column_name, count(*) AS row_count, count(*) - count(id_number) AS null_count, count(DISTINCT id_number) AS distinct_count FROM claims
UNION ALL SELECT 'insurer_code' AS column_name, count(*) AS row_count, count(*) - count(insurer_code) AS null_count, count(DISTINCT insurer_code) AS distinct_count FROM claims
UNION ALL SELECT 'insurer_name' AS column_name, count(*) AS row_count, count(*) - count(insurer_name) AS null_count, count(DISTINCT insurer_name) AS distinct_count FROM claims
UNION ALL SELECT 'regime' AS column_name, count(*) AS row_count, count(*) - count(regime) AS null_count, count(DISTINCT regime) AS distinct_count FROM claims
UNION ALL SELECT 'record_type' AS column_name, count(*) AS row_count, count(*) - count(record_type) AS null_count, count(DISTINCT record_type) AS distinct_count FROM claims
UNION ALL SELECT 'activity_code' AS column_name, count(*) AS row_count, count(*) - count(activity_code) AS null_count, count(DISTINCT activity_code) AS distinct_count FROM claims
UNION ALL SELECT 'activity_name' AS column_name, count(*) AS row_count, count(*) - count(activity_name) AS null_count, count(DISTINCT activity_name) AS distinct_count FROM claims
UNION ALL SELECT 'activity_desc' AS column_name, count(*) AS row_count, count(*) - count(activity_desc) AS null_count, count(DISTINCT activity_desc) AS distinct_count FROM claims
UNION ALL SELECT 'activity_type' AS column_name, count(*) AS row_count, count(*) - count(activity_type) AS null_count, count(DISTINCT activity_type) AS distinct_count FROM claims
UNION ALL SELECT 'rule_code' AS column_name, count(*) AS row_count, count(*) - count(rule_code) AS null_count, count(DISTINCT rule_code) AS distinct_count FROM claims
UNION ALL SELECT 'rule_name' AS column_name, count(*) AS row_count, count(*) - count(rule_name) AS null_count, count(DISTINCT rule_name) AS distinct_count FROM claims
UNION ALL SELECT 'amount' AS column_name, count(*) AS row_count, count(*) - count(amount) AS null_count, count(DISTINCT amount) AS distinct_count FROM claims
UNION ALL SELECT 'loaded_at' AS column_name, count(*) AS row_count, count(*) - count(loaded_at) AS null_count, count(DISTINCT loaded_at) AS distinct_count FROM claims
