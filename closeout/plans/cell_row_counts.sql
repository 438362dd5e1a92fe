-- First-event users of every cell.
WITH
-- @close_ctes
, cells AS (SELECT 'ALL' AS region, 'NEW' AS model, 'Android' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'NEW' AS model, 'Android' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'NEW' AS model, 'Android' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'NEW' AS model, 'Android' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'NEW' AS model, 'Android' AS platform, 'conversionStep_[registration]_success' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'NEW' AS model, 'iOS' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'NEW' AS model, 'iOS' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'NEW' AS model, 'iOS' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'NEW' AS model, 'iOS' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'NEW' AS model, 'iOS' AS platform, 'conversionStep_[registration]_success' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'OLD' AS model, 'Android' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'OLD' AS model, 'Android' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'OLD' AS model, 'Android' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'OLD' AS model, 'Android' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'OLD' AS model, 'Android' AS platform, 'conversionStep_[registration]_success' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'OLD' AS model, 'iOS' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'OLD' AS model, 'iOS' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'OLD' AS model, 'iOS' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'OLD' AS model, 'iOS' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'OLD' AS model, 'iOS' AS platform, 'conversionStep_[registration]_success' AS Event_Name UNION ALL SELECT 'RU' AS region, 'NEW' AS model, 'Android' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'RU' AS region, 'NEW' AS model, 'Android' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'RU' AS region, 'NEW' AS model, 'Android' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'RU' AS region, 'NEW' AS model, 'Android' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'RU' AS region, 'NEW' AS model, 'Android' AS platform, 'conversionStep_[registration]_success' AS Event_Name UNION ALL SELECT 'RU' AS region, 'NEW' AS model, 'iOS' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'RU' AS region, 'NEW' AS model, 'iOS' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'RU' AS region, 'NEW' AS model, 'iOS' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'RU' AS region, 'NEW' AS model, 'iOS' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'RU' AS region, 'NEW' AS model, 'iOS' AS platform, 'conversionStep_[registration]_success' AS Event_Name UNION ALL SELECT 'RU' AS region, 'OLD' AS model, 'Android' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'RU' AS region, 'OLD' AS model, 'Android' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'RU' AS region, 'OLD' AS model, 'Android' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'RU' AS region, 'OLD' AS model, 'Android' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'RU' AS region, 'OLD' AS model, 'Android' AS platform, 'conversionStep_[registration]_success' AS Event_Name UNION ALL SELECT 'RU' AS region, 'OLD' AS model, 'iOS' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'RU' AS region, 'OLD' AS model, 'iOS' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'RU' AS region, 'OLD' AS model, 'iOS' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'RU' AS region, 'OLD' AS model, 'iOS' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'RU' AS region, 'OLD' AS model, 'iOS' AS platform, 'conversionStep_[registration]_success' AS Event_Name)
SELECT c.region, c.model, c.platform, c.Event_Name, CAST(count(f.row_seq) AS BIGINT) AS rows
FROM cells c LEFT JOIN first_ev f ON f.region = c.region AND f.model = c.model AND f.platform = c.platform AND f.Event_Name = c.Event_Name
GROUP BY ALL
