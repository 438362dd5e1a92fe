-- Registered users of each listed partner, and those with each other conversion event.
WITH
-- @close_ctes
, reached AS (
    SELECT r.region, r.model, r.platform, r.Partner, r.AppsFlyer_ID,
           coalesce(bool_or(o.Event_Name = 'ftd1'), false) AS ftd1, coalesce(bool_or(o.Event_Name = 'ftd2'), false) AS ftd2,
           coalesce(bool_or(o.Event_Name = 'std1'), false) AS std1, coalesce(bool_or(o.Event_Name = 'dep300'), false) AS dep300
    FROM first_ev r
    LEFT JOIN first_ev o
      ON o.region = r.region AND o.model = r.model AND o.platform = r.platform AND o.AppsFlyer_ID = r.AppsFlyer_ID
     AND o.Event_Name <> r.Event_Name
    WHERE r.Event_Name = 'conversionStep_[registration]_success' AND r.AppsFlyer_ID IS NOT NULL
    GROUP BY ALL
)
SELECT p.region, p.model, p.platform, p.Partner, count(r.AppsFlyer_ID) AS registered,
       count(*) FILTER (WHERE ftd1) AS ftd1, count(*) FILTER (WHERE ftd2) AS ftd2, count(*) FILTER (WHERE std1) AS std1,
       count(*) FILTER (WHERE dep300) AS dep300, count(*) FILTER (WHERE ftd1 OR ftd2 OR std1 OR dep300) AS converted
FROM partners p LEFT JOIN reached r USING (region, model, platform, Partner)
GROUP BY ALL
