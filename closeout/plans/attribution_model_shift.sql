-- How the users of each partner differ between the two attribution models.
WITH
-- @close_ctes
, paired AS (
    SELECT a.region, a.platform, a.Event_Name, a.model, a.Partner, b.model IS NOT NULL AS counted,
           a.Partner IS NOT DISTINCT FROM b.Partner AS same
    FROM first_ev a
    LEFT JOIN first_ev b
      ON b.region = a.region AND b.platform = a.platform AND b.Event_Name = a.Event_Name AND b.model <> a.model
     AND b.AppsFlyer_ID IS NOT DISTINCT FROM a.AppsFlyer_ID
    WHERE a.Partner IS NOT NULL
)
SELECT region, platform, Event_Name, Partner,
       count(*) FILTER (WHERE model = 'NEW' AND counted AND same) AS both,
       count(*) FILTER (WHERE model = 'NEW' AND counted AND NOT same) AS new_moved,
       count(*) FILTER (WHERE model = 'NEW' AND NOT counted) AS new_only,
       count(*) FILTER (WHERE model = 'OLD' AND counted AND NOT same) AS old_moved,
       count(*) FILTER (WHERE model = 'OLD' AND NOT counted) AS old_only
FROM paired GROUP BY ALL
