-- Rows of claims.
SELECT count(*) AS row_count FROM claims
