-- Whether each shard is scanned, by compact date text.
SELECT table_suffix, tok AS last_token, coalesce(tok BETWEEN '20241201' AND '20250101', false) AS in_range
FROM (SELECT DISTINCT table_suffix, string_split(table_suffix, '_')[-1] AS tok FROM inapp_events)
