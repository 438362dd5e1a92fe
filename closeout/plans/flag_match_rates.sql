-- Selected first flags and their matches per cell.
WITH
-- @close_ctes
, cells AS (SELECT 'ALL' AS region, 'NEW' AS model, 'Android' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'NEW' AS model, 'Android' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'NEW' AS model, 'Android' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'NEW' AS model, 'Android' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'NEW' AS model, 'Android' AS platform, 'conversionStep_[registration]_success' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'NEW' AS model, 'iOS' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'NEW' AS model, 'iOS' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'NEW' AS model, 'iOS' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'NEW' AS model, 'iOS' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'NEW' AS model, 'iOS' AS platform, 'conversionStep_[registration]_success' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'OLD' AS model, 'Android' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'OLD' AS model, 'Android' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'OLD' AS model, 'Android' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'OLD' AS model, 'Android' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'OLD' AS model, 'Android' AS platform, 'conversionStep_[registration]_success' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'OLD' AS model, 'iOS' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'OLD' AS model, 'iOS' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'OLD' AS model, 'iOS' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'OLD' AS model, 'iOS' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'ALL' AS region, 'OLD' AS model, 'iOS' AS platform, 'conversionStep_[registration]_success' AS Event_Name UNION ALL SELECT 'RU' AS region, 'NEW' AS model, 'Android' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'RU' AS region, 'NEW' AS model, 'Android' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'RU' AS region, 'NEW' AS model, 'Android' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'RU' AS region, 'NEW' AS model, 'Android' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'RU' AS region, 'NEW' AS model, 'Android' AS platform, 'conversionStep_[registration]_success' AS Event_Name UNION ALL SELECT 'RU' AS region, 'NEW' AS model, 'iOS' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'RU' AS region, 'NEW' AS model, 'iOS' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'RU' AS region, 'NEW' AS model, 'iOS' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'RU' AS region, 'NEW' AS model, 'iOS' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'RU' AS region, 'NEW' AS model, 'iOS' AS platform, 'conversionStep_[registration]_success' AS Event_Name UNION ALL SELECT 'RU' AS region, 'OLD' AS model, 'Android' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'RU' AS region, 'OLD' AS model, 'Android' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'RU' AS region, 'OLD' AS model, 'Android' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'RU' AS region, 'OLD' AS model, 'Android' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'RU' AS region, 'OLD' AS model, 'Android' AS platform, 'conversionStep_[registration]_success' AS Event_Name UNION ALL SELECT 'RU' AS region, 'OLD' AS model, 'iOS' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'RU' AS region, 'OLD' AS model, 'iOS' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'RU' AS region, 'OLD' AS model, 'iOS' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'RU' AS region, 'OLD' AS model, 'iOS' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'RU' AS region, 'OLD' AS model, 'iOS' AS platform, 'conversionStep_[registration]_success' AS Event_Name),
fm AS (
    SELECT c.region, c.model, c.platform, c.Event_Name, f.row_seq,
           EXISTS (SELECT 1 FROM first_ev e WHERE e.region = c.region AND e.model = c.model AND e.platform = c.platform
                   AND e.Event_Name = c.Event_Name AND e.AppsFlyer_ID IS NOT DISTINCT FROM f.AppsFlyer_ID) AS hit
    FROM cells c JOIN first_fl f ON f.region = c.region AND f.platform = c.platform AND f.Event_Name = c.Event_Name
)
SELECT c.region, c.model, c.platform, c.Event_Name,
       CAST(count(fm.row_seq) AS BIGINT) AS flags,
       CAST(count(*) FILTER (WHERE fm.hit) AS BIGINT) AS matched,
       CAST(count(fm.row_seq) - count(*) FILTER (WHERE fm.hit) AS BIGINT) AS unmatched
FROM cells c LEFT JOIN fm ON fm.region = c.region AND fm.model = c.model AND fm.platform = c.platform AND fm.Event_Name = c.Event_Name
GROUP BY ALL
