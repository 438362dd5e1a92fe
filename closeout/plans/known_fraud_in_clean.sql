-- Clean first converters whom some flag line with a reason names.
WITH
-- @close_ctes
, known AS (
    SELECT region, model, platform, Event_Name, Partner, count(*) AS known FROM users
    WHERE Fraud_Reason IS NULL AND AppsFlyer_ID IN (
        SELECT AppsFlyer_ID FROM flag_lines WHERE Fraud_Reason IS NOT NULL AND AppsFlyer_ID IS NOT NULL)
    GROUP BY ALL
)
SELECT region, model, platform, Event_Name, Partner, fraud, clean, total, CAST(coalesce(known, 0) AS BIGINT) AS known,
       round(round((fraud + coalesce(known, 0)) / (total + 0.0001::DOUBLE), 4) * 100, 2) AS user_fraud_pct
FROM counts LEFT JOIN known USING (region, model, platform, Event_Name, Partner)
