WITH android AS (SELECT * FROM fraud_inapps_android),
ios AS (SELECT * FROM fraud_inapps_ios),
restated AS (
    WITH
-- @close_ctes
    SELECT * FROM rates
),
stored AS (
    WITH fraud_inapps_android AS (
        SELECT * FROM android
        WHERE Detection_Date <= '2024-12-31'
          AND Detection_Date NOT IN ('', '#NA', '#N/A', '#N/A N/A', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
    ),
    fraud_inapps_ios AS (
        SELECT * FROM ios
        WHERE Detection_Date <= '2024-12-31'
          AND Detection_Date NOT IN ('', '#NA', '#N/A', '#N/A N/A', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
    ),
-- @close_ctes
    SELECT * FROM rates
)
SELECT r.region, r.model, r.platform, r.Event_Name, r.Partner, r.total, s.fraud AS first_fraud, r.fraud,
       s.organic_fraud AS first_organic_fraud, r.organic_fraud, s.fraud_pct AS first_fraud_pct, r.fraud_pct
FROM restated r
JOIN stored s USING (region, model, platform, Event_Name, Partner)
WHERE r.fraud <> s.fraud OR r.organic_fraud <> s.organic_fraud
