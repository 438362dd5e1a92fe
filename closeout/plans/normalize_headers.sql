-- Each export column: 1-based position, name as in the table, and name with spaces as '_'.
SELECT table_name, CAST(column_index AS INTEGER) AS position, column_name AS source_name,
       replace(column_name, ' ', '_') AS name
FROM duckdb_columns()
WHERE table_name IN ('fraud_inapps_android', 'fraud_inapps_ios')
