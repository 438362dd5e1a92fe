-- Partner summary where the user without an id matches no flag.
WITH
-- @close_ctes
, users_strict AS (
    SELECT e.region, e.model, e.platform, e.Event_Name, e.Partner, f.Fraud_Reason, f.Rejected_Reason_Value
    FROM first_ev e
    LEFT JOIN first_fl f
      ON f.region = e.region AND f.platform = e.platform AND f.Event_Name = e.Event_Name
     AND f.AppsFlyer_ID = e.AppsFlyer_ID
), counts_strict AS (
    SELECT g.region, g.model, g.platform, g.Event_Name, g.Partner,
           CAST(count(u.Fraud_Reason) AS BIGINT) AS fraud,
           CAST(count(*) FILTER (WHERE u.Rejected_Reason_Value = 'organic') AS BIGINT) AS organic_fraud,
           CAST(count(u.Partner) FILTER (WHERE u.Fraud_Reason IS NULL) AS BIGINT) AS clean,
           CAST(count(u.Partner) AS BIGINT) AS total
    FROM grid g
    LEFT JOIN users_strict u
      ON u.region = g.region AND u.model = g.model AND u.platform = g.platform
     AND u.Event_Name = g.Event_Name AND u.Partner = g.Partner
    GROUP BY ALL
)
SELECT region, model, platform, Event_Name, Partner, fraud, organic_fraud, clean, total,
       round(round(fraud / (total + 0.0001::DOUBLE), 4) * 100, 2) AS fraud_pct,
       round(round(organic_fraud / (total + 0.0001::DOUBLE), 4) * 100, 2) AS organic_fraud_pct
FROM counts_strict
