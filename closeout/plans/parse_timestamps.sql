-- Flag time texts parsed as timestamps.
WITH
-- @close_ctes
SELECT platform, row_seq,
       CAST(strptime(Event_Time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS Event_Time,
       CAST(strptime(Install_Time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS Install_Time,
       CAST(strptime(Attributed_Touch_Time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS Attributed_Touch_Time
FROM flag_lines
