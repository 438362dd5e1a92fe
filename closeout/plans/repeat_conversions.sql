-- Users whom a month counts as first converters after an earlier month did.
WITH
-- @backfill_ctes
SELECT cur.period_start, cur.region, cur.model, cur.platform, cur.Event_Name, cur.AppsFlyer_ID, cur.Partner,
       min(prev.period_start) AS first_period_start, arg_min(struct_pack(p := prev.Partner), prev.period_start).p AS first_partner
FROM first_ev cur
JOIN first_ev prev
  ON prev.period_start < cur.period_start AND prev.region = cur.region AND prev.model = cur.model
 AND prev.platform = cur.platform AND prev.Event_Name = cur.Event_Name AND prev.AppsFlyer_ID = cur.AppsFlyer_ID
GROUP BY ALL
