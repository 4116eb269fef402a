-- Procedures added, removed, changed or kept between consecutive versions.
WITH d AS (SELECT DISTINCT * FROM crosswalk)
SELECT 'code_201802' AS from_version, 'code_202001' AS to_version,
  count(*) FILTER (WHERE code_201802 IS NULL AND code_202001 IS NOT NULL) AS added,
  count(*) FILTER (WHERE code_201802 IS NOT NULL AND code_202001 IS NULL) AS removed,
  count(*) FILTER (WHERE code_201802 IS NOT NULL AND code_202001 IS NOT NULL AND code_201802 <> code_202001) AS changed,
  count(*) FILTER (WHERE code_201802 IS NOT NULL AND code_202001 IS NOT NULL AND code_201802 = code_202001) AS kept
FROM d
UNION ALL SELECT 'code_202001' AS from_version, 'code_202101' AS to_version,
  count(*) FILTER (WHERE code_202001 IS NULL AND code_202101 IS NOT NULL) AS added,
  count(*) FILTER (WHERE code_202001 IS NOT NULL AND code_202101 IS NULL) AS removed,
  count(*) FILTER (WHERE code_202001 IS NOT NULL AND code_202101 IS NOT NULL AND code_202001 <> code_202101) AS changed,
  count(*) FILTER (WHERE code_202001 IS NOT NULL AND code_202101 IS NOT NULL AND code_202001 = code_202101) AS kept
FROM d
UNION ALL SELECT 'code_202101' AS from_version, 'code_202202' AS to_version,
  count(*) FILTER (WHERE code_202101 IS NULL AND code_202202 IS NOT NULL) AS added,
  count(*) FILTER (WHERE code_202101 IS NOT NULL AND code_202202 IS NULL) AS removed,
  count(*) FILTER (WHERE code_202101 IS NOT NULL AND code_202202 IS NOT NULL AND code_202101 <> code_202202) AS changed,
  count(*) FILTER (WHERE code_202101 IS NOT NULL AND code_202202 IS NOT NULL AND code_202101 = code_202202) AS kept
FROM d
