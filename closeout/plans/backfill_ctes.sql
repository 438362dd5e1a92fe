-- Shared steps of a close over every calendar month with events, as DuckDB SQL over the
-- tables inapp_events, fraud_inapps_android and fraud_inapps_ios. Every step carries
-- period_start; statements include them in place of the line "-- @backfill_ctes".
ev AS (
    SELECT *,
           CAST(try_strptime(string_split(table_suffix, '_')[-1], '%Y%m%d') AS DATE) AS shard_date
    FROM inapp_events
),
months AS (
    SELECT DISTINCT CAST(date_trunc('month', Event_Time) AS DATE) AS period_start
    FROM inapp_events WHERE Event_Time IS NOT NULL
),
periods AS (
    SELECT period_start, CAST(last_day(period_start) AS DATE) AS period_end FROM months
),
scanned AS (
    SELECT e.*, p.period_start, p.period_end
    FROM ev e JOIN periods p
      ON e.shard_date BETWEEN p.period_start AND CAST(p.period_end + INTERVAL 1 DAY AS DATE)
),
conversions AS (
    SELECT * FROM scanned
    WHERE Event_Name IN ('ftd1', 'ftd2', 'std1', 'dep300', 'conversionStep_[registration]_success')
),
labelled AS (
    SELECT c.*, r.region, m.model
    FROM conversions c
    CROSS JOIN (VALUES ('ALL'), ('RU')) r(region)
    CROSS JOIN (VALUES ('NEW'), ('OLD')) m(model)
    WHERE (r.region = 'ALL' OR c.Country_Code = 'RU')
      AND ((m.model = 'NEW'
            AND c.Event_Time >= CAST(c.period_start AS TIMESTAMP)
            AND c.Event_Time < CAST(c.period_end + INTERVAL 1 DAY AS TIMESTAMP)
            AND c.Install_Time + INTERVAL 30 DAY > c.Event_Time)
        OR (m.model = 'OLD'
            AND c.Install_Time >= CAST(c.period_start AS TIMESTAMP)
            AND c.Install_Time < CAST(c.period_end + INTERVAL 1 DAY AS TIMESTAMP)))
),
attributed AS (
    SELECT * REPLACE (
        CASE WHEN Partner IS NULL AND suffix(Media_Source, '_int') THEN Media_Source
             ELSE Partner END AS Partner)
    FROM labelled
),
first_ev AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY period_start, region, model, platform, Event_Name, AppsFlyer_ID
            ORDER BY Event_Time ASC NULLS LAST, row_seq ASC, table_suffix ASC NULLS LAST) AS rn
        FROM attributed)
    WHERE rn = 1
),
flag_raw AS (
    SELECT 'Android' AS platform, row_seq, AppsFlyer_ID, Event_Name, Event_Time, Install_Time,
           Attributed_Touch_Time, Country_Code, Fraud_Reason, Rejected_Reason,
           Rejected_Reason_Value, Detection_Date
    FROM fraud_inapps_android
    UNION ALL
    SELECT 'iOS' AS platform, row_seq, AppsFlyer_ID, Event_Name, Event_Time, Install_Time,
           Attributed_Touch_Time, Country_Code, Fraud_Reason, Rejected_Reason,
           Rejected_Reason_Value, Detection_Date
    FROM fraud_inapps_ios
),
tokens AS (
    SELECT unnest(['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null',
                   'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN',
                   '-1.#QNAN']) AS token
),
flag_lines AS (
    SELECT platform, row_seq,
           CASE WHEN AppsFlyer_ID IN (SELECT token FROM tokens) THEN NULL ELSE AppsFlyer_ID END AS AppsFlyer_ID,
           CASE WHEN Event_Name IN (SELECT token FROM tokens) THEN NULL ELSE Event_Name END AS Event_Name,
           CASE WHEN Event_Time IN (SELECT token FROM tokens) THEN NULL ELSE Event_Time END AS Event_Time,
           CASE WHEN Install_Time IN (SELECT token FROM tokens) THEN NULL ELSE Install_Time END AS Install_Time,
           CASE WHEN Attributed_Touch_Time IN (SELECT token FROM tokens) THEN NULL ELSE Attributed_Touch_Time END AS Attributed_Touch_Time,
           CASE WHEN Country_Code IN (SELECT token FROM tokens) THEN NULL ELSE Country_Code END AS Country_Code,
           CASE WHEN Fraud_Reason IN (SELECT token FROM tokens) THEN NULL ELSE Fraud_Reason END AS Fraud_Reason,
           CASE WHEN Rejected_Reason IN (SELECT token FROM tokens) THEN NULL ELSE Rejected_Reason END AS Rejected_Reason,
           CASE WHEN Rejected_Reason_Value IN (SELECT token FROM tokens) THEN NULL ELSE Rejected_Reason_Value END AS Rejected_Reason_Value,
           CASE WHEN Detection_Date IN (SELECT token FROM tokens) THEN NULL ELSE Detection_Date END AS Detection_Date
    FROM flag_raw
),
flag_extract AS (
    SELECT f.* REPLACE (CAST(strptime(f.Event_Time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS Event_Time),
           r.region, p.period_start
    FROM flag_lines f
    CROSS JOIN (VALUES ('ALL'), ('RU')) r(region)
    JOIN periods p
      ON CAST(strptime(f.Event_Time, '%Y-%m-%d %H:%M:%S') AS DATE) BETWEEN p.period_start AND p.period_end
    WHERE f.Event_Name IN ('ftd1', 'ftd2', 'std1', 'dep300', 'conversionStep_[registration]_success')
      AND f.Event_Time IS NOT NULL
      AND (r.region = 'ALL' OR f.Country_Code = 'RU')
),
first_fl AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY period_start, region, platform, Event_Name, AppsFlyer_ID ORDER BY row_seq) AS rn
        FROM flag_extract)
    WHERE rn = 1
),
users AS (
    SELECT e.period_start, e.region, e.model, e.platform, e.Attributed_Touch_Type, e.Attributed_Touch_Time,
           e.Install_Time, e.Event_Time, e.Event_Name, e.Cost_Model, e.Cost_Value,
           e.Cost_Currency, e.Event_Source, e.Partner, e.Media_Source, e.Channel, e.Campaign,
           e.Campaign_ID, e.Adset, e.Adset_ID, e.Ad, e.Ad_ID, e.Ad_Type, e.Site_ID,
           e.Country_Code, e.DMA, e.Carrier, e.AppsFlyer_ID, e.IMEI, e.App_ID,
           e.Attribution_Lookback, e.Match_Type,
           CAST(strptime(f.Attributed_Touch_Time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS flag_Attributed_Touch_Time,
           CAST(strptime(f.Install_Time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS flag_Install_Time,
           f.Fraud_Reason, f.Event_Name AS flag_Event_Name, f.Detection_Date,
           f.Rejected_Reason_Value, e.row_seq
    FROM first_ev e
    LEFT JOIN first_fl f
      ON f.period_start = e.period_start AND f.region = e.region AND f.platform = e.platform
     AND f.Event_Name = e.Event_Name AND f.AppsFlyer_ID IS NOT DISTINCT FROM e.AppsFlyer_ID
),
partners AS (
    SELECT DISTINCT period_start, region, model, platform, Partner FROM attributed WHERE Partner IS NOT NULL
),
grid AS (
    SELECT p.*, e.Event_Name
    FROM partners p
    CROSS JOIN (VALUES ('ftd1'), ('ftd2'), ('std1'), ('dep300'),
                       ('conversionStep_[registration]_success')) e(Event_Name)
),
counts AS (
    SELECT g.period_start, g.region, g.model, g.platform, g.Event_Name, g.Partner,
           CAST(count(u.Fraud_Reason) AS BIGINT) AS fraud,
           CAST(count(*) FILTER (WHERE u.Rejected_Reason_Value = 'organic') AS BIGINT) AS organic_fraud,
           CAST(count(u.Partner) FILTER (WHERE u.Fraud_Reason IS NULL) AS BIGINT) AS clean,
           CAST(count(u.Partner) AS BIGINT) AS total
    FROM grid g
    LEFT JOIN users u
      ON u.period_start = g.period_start AND u.region = g.region AND u.model = g.model
     AND u.platform = g.platform
     AND u.Event_Name = g.Event_Name AND u.Partner = g.Partner
    GROUP BY ALL
),
rates AS (
    SELECT *,
           round(round(fraud / (total + 0.0001::DOUBLE), 4) * 100, 2) AS fraud_pct,
           round(round(organic_fraud / (total + 0.0001::DOUBLE), 4) * 100, 2) AS organic_fraud_pct
    FROM counts
)
