-- Shape and arithmetic laws per report and platform.
WITH
-- @close_ctes
, rp AS (SELECT * FROM (VALUES ('ALL'), ('RU')) a(region), (VALUES ('NEW'), ('OLD')) b(model), (VALUES ('Android'), ('iOS')) c(platform)),
np AS (SELECT region, model, platform, count(*) AS n FROM partners GROUP BY ALL),
ns AS (SELECT region, model, platform, count(*) AS n, count(*) FILTER (WHERE fraud + clean <> total) AS bad FROM rates GROUP BY ALL),
nu AS (SELECT region, model, platform, count(*) AS n FROM users GROUP BY ALL),
nf AS (SELECT region, model, platform, count(*) AS n FROM first_ev GROUP BY ALL)
SELECT rp.region, rp.model, rp.platform,
       CAST(coalesce(np.n, 0) AS BIGINT) AS partners, CAST(coalesce(ns.n, 0) AS BIGINT) AS summary_rows,
       CAST(coalesce(nu.n, 0) AS BIGINT) AS users, CAST(coalesce(nf.n, 0) AS BIGINT) AS first_events,
       coalesce(ns.n, 0) = 5 * coalesce(np.n, 0) AS shape_ok,
       coalesce(ns.bad, 0) = 0 AS sums_ok,
       coalesce(nu.n, 0) = coalesce(nf.n, 0) AS join_ok
FROM rp
LEFT JOIN np USING (region, model, platform)
LEFT JOIN ns USING (region, model, platform)
LEFT JOIN nu USING (region, model, platform)
LEFT JOIN nf USING (region, model, platform)
