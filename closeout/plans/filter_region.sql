-- Delivered rows labelled with their report regions.
SELECT 'ALL' AS region, row_seq, table_suffix, Country_Code FROM inapp_events
UNION ALL
SELECT 'RU', row_seq, table_suffix, Country_Code FROM inapp_events WHERE Country_Code = 'RU'
