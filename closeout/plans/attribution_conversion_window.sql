-- NEW model rows of the scanned conversions.
WITH
-- @close_ctes
SELECT row_seq, table_suffix, platform, Event_Name, AppsFlyer_ID, Install_Time, Event_Time, Partner, Media_Source, Country_Code FROM conversions
WHERE Event_Time >= TIMESTAMP '2024-12-01 00:00:00' AND Event_Time < TIMESTAMP '2025-01-01 00:00:00'
  AND Install_Time + INTERVAL 30 DAY > Event_Time
