-- Rows of one document number per document type.
SELECT id_type, id_number, count(*) AS row_count FROM claims WHERE id_number = '{lookup}' GROUP BY ALL
