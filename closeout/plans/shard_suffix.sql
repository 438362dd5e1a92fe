-- Shard day of each suffix.
SELECT table_suffix, tok AS last_token,
       CASE WHEN regexp_full_match(tok, '[0-9]{8}') THEN CAST(try_strptime(tok, '%Y%m%d') AS DATE) END AS shard_date
FROM (SELECT DISTINCT table_suffix, string_split(table_suffix, '_')[-1] AS tok FROM inapp_events)
