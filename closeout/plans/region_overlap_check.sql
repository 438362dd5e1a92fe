-- RU first converters also seen by the ALL report.
WITH
-- @close_ctes
, g AS (SELECT 'NEW' AS model, 'Android' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'NEW' AS model, 'Android' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'NEW' AS model, 'Android' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'NEW' AS model, 'Android' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'NEW' AS model, 'Android' AS platform, 'conversionStep_[registration]_success' AS Event_Name UNION ALL SELECT 'NEW' AS model, 'iOS' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'NEW' AS model, 'iOS' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'NEW' AS model, 'iOS' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'NEW' AS model, 'iOS' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'NEW' AS model, 'iOS' AS platform, 'conversionStep_[registration]_success' AS Event_Name UNION ALL SELECT 'OLD' AS model, 'Android' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'OLD' AS model, 'Android' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'OLD' AS model, 'Android' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'OLD' AS model, 'Android' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'OLD' AS model, 'Android' AS platform, 'conversionStep_[registration]_success' AS Event_Name UNION ALL SELECT 'OLD' AS model, 'iOS' AS platform, 'ftd1' AS Event_Name UNION ALL SELECT 'OLD' AS model, 'iOS' AS platform, 'ftd2' AS Event_Name UNION ALL SELECT 'OLD' AS model, 'iOS' AS platform, 'std1' AS Event_Name UNION ALL SELECT 'OLD' AS model, 'iOS' AS platform, 'dep300' AS Event_Name UNION ALL SELECT 'OLD' AS model, 'iOS' AS platform, 'conversionStep_[registration]_success' AS Event_Name)
SELECT g.model, g.platform, g.Event_Name,
       CAST((SELECT count(*) FROM first_ev e WHERE e.region = 'RU' AND e.model = g.model AND e.platform = g.platform AND e.Event_Name = g.Event_Name) AS BIGINT) AS ru_users,
       CAST((SELECT count(*) FROM first_ev e WHERE e.region = 'RU' AND e.model = g.model AND e.platform = g.platform AND e.Event_Name = g.Event_Name
              AND EXISTS (SELECT 1 FROM first_ev a WHERE a.region = 'ALL' AND a.model = e.model AND a.platform = e.platform
                          AND a.Event_Name = e.Event_Name AND a.AppsFlyer_ID IS NOT DISTINCT FROM e.AppsFlyer_ID)) AS BIGINT) AS in_all,
       CAST((SELECT count(*) FROM first_fl f WHERE f.region = 'RU' AND f.platform = g.platform AND f.Event_Name = g.Event_Name) AS BIGINT) AS ru_flags,
       CAST((SELECT count(*) FROM first_fl f WHERE f.region = 'ALL' AND f.platform = g.platform AND f.Event_Name = g.Event_Name) AS BIGINT) AS all_flags
FROM g
