-- Detection lag of the month's selected flags (region ALL) per platform and reason.
WITH
-- @close_ctes
, lagged AS (
    SELECT platform, Fraud_Reason, CAST(try_strptime(Detection_Date, '%Y-%m-%d') AS DATE) AS detected,
           CAST(Event_Time AS DATE) AS converted
    FROM flag_extract WHERE region = 'ALL'
)
SELECT platform, Fraud_Reason, CAST(count(*) AS BIGINT) AS lines, CAST(count(detected) AS BIGINT) AS detected,
       CAST(max(date_diff('day', converted, detected)) AS INTEGER) AS max_lag_days,
       CAST(count(*) FILTER (WHERE detected > DATE '2025-01-06') AS BIGINT) AS after_close
FROM lagged
GROUP BY ALL
