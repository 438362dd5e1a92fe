-- Scanned rows and flag lines per platform and conversion event.
WITH
-- @close_ctes
, src AS (
    SELECT 'event' AS source, platform, Event_Name FROM scanned
    UNION ALL
    SELECT 'flag', platform, Event_Name FROM flag_lines
), grid20 AS (SELECT 'event' AS source, 'Android' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'event' AS source, 'Android' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'event' AS source, 'Android' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'event' AS source, 'Android' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'event' AS source, 'Android' AS platform, 'conversionStep_[registration]_success' AS Event_Name UNION ALL SELECT 'event' AS source, 'iOS' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'event' AS source, 'iOS' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'event' AS source, 'iOS' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'event' AS source, 'iOS' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'event' AS source, 'iOS' AS platform, 'conversionStep_[registration]_success' AS Event_Name UNION ALL SELECT 'flag' AS source, 'Android' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'flag' AS source, 'Android' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'flag' AS source, 'Android' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'flag' AS source, 'Android' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'flag' AS source, 'Android' AS platform, 'conversionStep_[registration]_success' AS Event_Name UNION ALL SELECT 'flag' AS source, 'iOS' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'flag' AS source, 'iOS' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'flag' AS source, 'iOS' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'flag' AS source, 'iOS' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'flag' AS source, 'iOS' AS platform, 'conversionStep_[registration]_success' AS Event_Name)
SELECT g.source, g.platform, g.Event_Name, CAST(count(s.source) AS BIGINT) AS rows
FROM grid20 g LEFT JOIN src s ON s.source = g.source AND s.platform = g.platform AND s.Event_Name = g.Event_Name
GROUP BY ALL
