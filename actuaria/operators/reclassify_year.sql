-- One report year classified against the 2022 catalogue column only.
SELECT c.claim_id, c.id_type, c.id_number, c.insurer_code, c.report_year, c.regime, c.activity_code, c.amount,
       c.service_date, x.canonical_code, coalesce(x.rule_code, 'Medicamentos y otros procedimientos') AS rule_code, coalesce(x.rule_name, 'Medicamentos y otros procedimientos') AS rule_name
FROM claims_raw c LEFT JOIN crosswalk x ON c.activity_code = x.code_202202
WHERE c.report_year = 2022 AND c.service_date >= DATE '2018-01-01' AND c.service_date < DATE '2023-01-01'
