-- Late and early rows per platform and shard day.
WITH ev AS (
    SELECT *, CASE WHEN regexp_full_match(string_split(table_suffix, '_')[-1], '[0-9]{8}')
                   THEN CAST(try_strptime(string_split(table_suffix, '_')[-1], '%Y%m%d') AS DATE) END AS shard_date
    FROM inapp_events
)
SELECT platform, shard_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE CAST(Event_Time AS DATE) < shard_date) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE CAST(Event_Time AS DATE) > shard_date) AS BIGINT) AS early,
       CAST(count(*) FILTER (WHERE Event_Time IS NULL) AS BIGINT) AS null_time
FROM ev GROUP BY ALL
