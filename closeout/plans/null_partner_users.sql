-- First converters with a null partner per cell.
WITH
-- @close_ctes
, cells AS (SELECT 'ALL' AS region, 'NEW' AS model, 'Android' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'NEW' AS model, 'Android' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'NEW' AS model, 'Android' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'NEW' AS model, 'Android' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'NEW' AS model, 'Android' AS platform, 'conversionStep_[registration]_success' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'NEW' AS model, 'iOS' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'NEW' AS model, 'iOS' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'NEW' AS model, 'iOS' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'NEW' AS model, 'iOS' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'NEW' AS model, 'iOS' AS platform, 'conversionStep_[registration]_success' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'OLD' AS model, 'Android' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'OLD' AS model, 'Android' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'OLD' AS model, 'Android' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'OLD' AS model, 'Android' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'OLD' AS model, 'Android' AS platform, 'conversionStep_[registration]_success' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'OLD' AS model, 'iOS' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'OLD' AS model, 'iOS' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'OLD' AS model, 'iOS' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'OLD' AS model, 'iOS' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'OLD' AS model, 'iOS' AS platform, 'conversionStep_[registration]_success' AS Event_Name UNION ALL SELECT 'RU' AS region, 'NEW' AS model, 'Android' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'RU' AS region, 'NEW' AS model, 'Android' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'RU' AS region, 'NEW' AS model, 'Android' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'RU' AS region, 'NEW' AS model, 'Android' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'RU' AS region, 'NEW' AS model, 'Android' AS platform, 'conversionStep_[registration]_success' AS Event_Name UNION ALL SELECT 'RU' AS region, 'NEW' AS model, 'iOS' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'RU' AS region, 'NEW' AS model, 'iOS' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'RU' AS region, 'NEW' AS model, 'iOS' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'RU' AS region, 'NEW' AS model, 'iOS' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'RU' AS region, 'NEW' AS model, 'iOS' AS platform, 'conversionStep_[registration]_success' AS Event_Name UNION ALL SELECT 'RU' AS region, 'OLD' AS model, 'Android' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'RU' AS region, 'OLD' AS model, 'Android' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'RU' AS region, 'OLD' AS model, 'Android' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'RU' AS region, 'OLD' AS model, 'Android' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'RU' AS region, 'OLD' AS model, 'Android' AS platform, 'conversionStep_[registration]_success' AS Event_Name UNION ALL SELECT 'RU' AS region, 'OLD' AS model, 'iOS' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'RU' AS region, 'OLD' AS model, 'iOS' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'RU' AS region, 'OLD' AS model, 'iOS' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'RU' AS region, 'OLD' AS model, 'iOS' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'RU' AS region, 'OLD' AS model, 'iOS' AS platform, 'conversionStep_[registration]_success' AS Event_Name)
SELECT c.region, c.model, c.platform, c.Event_Name,
       CAST(count(u.region) AS BIGINT) AS users, CAST(count(u.Fraud_Reason) AS BIGINT) AS fraud
FROM cells c LEFT JOIN users u ON u.region = c.region AND u.model = c.model AND u.platform = c.platform
 AND u.Event_Name = c.Event_Name AND u.Partner IS NULL
GROUP BY ALL
