-- Repeated deliveries per platform and shard day.
WITH ev AS (
    SELECT platform, row_seq,
           CASE WHEN regexp_full_match(string_split(table_suffix, '_')[-1], '[0-9]{8}')
                THEN CAST(try_strptime(string_split(table_suffix, '_')[-1], '%Y%m%d') AS DATE) END AS shard_date
    FROM inapp_events
), spread AS (
    SELECT platform, row_seq, count(DISTINCT shard_date) + max(CASE WHEN shard_date IS NULL THEN 1 ELSE 0 END) AS days
    FROM ev GROUP BY ALL
)
SELECT e.platform, e.shard_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT e.row_seq) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE s.days > 1) AS BIGINT) AS repeats_elsewhere
FROM ev e JOIN spread s ON s.platform = e.platform AND s.row_seq = e.row_seq
GROUP BY ALL
