-- Wide partner pivot per report and platform.
WITH
-- @close_ctes
, wide AS (
    SELECT region, model, platform, Partner, false AS is_total,
       coalesce(max(CASE WHEN Event_Name = 'ftd1' THEN fraud END), 0) AS ftd1_fraud,
       coalesce(max(CASE WHEN Event_Name = 'ftd1' THEN organic_fraud END), 0) AS ftd1_organic_fraud,
       coalesce(max(CASE WHEN Event_Name = 'ftd1' THEN clean END), 0) AS ftd1_clean,
       coalesce(max(CASE WHEN Event_Name = 'ftd1' THEN total END), 0) AS ftd1_total,
       coalesce(max(CASE WHEN Event_Name = 'ftd1' THEN fraud_pct END), 0) AS ftd1_fraud_pct,
       coalesce(max(CASE WHEN Event_Name = 'ftd1' THEN organic_fraud_pct END), 0) AS ftd1_organic_fraud_pct,
       coalesce(max(CASE WHEN Event_Name = 'ftd2' THEN fraud END), 0) AS ftd2_fraud,
       coalesce(max(CASE WHEN Event_Name = 'ftd2' THEN organic_fraud END), 0) AS ftd2_organic_fraud,
       coalesce(max(CASE WHEN Event_Name = 'ftd2' THEN clean END), 0) AS ftd2_clean,
       coalesce(max(CASE WHEN Event_Name = 'ftd2' THEN total END), 0) AS ftd2_total,
       coalesce(max(CASE WHEN Event_Name = 'ftd2' THEN fraud_pct END), 0) AS ftd2_fraud_pct,
       coalesce(max(CASE WHEN Event_Name = 'ftd2' THEN organic_fraud_pct END), 0) AS ftd2_organic_fraud_pct,
       coalesce(max(CASE WHEN Event_Name = 'std1' THEN fraud END), 0) AS std1_fraud,
       coalesce(max(CASE WHEN Event_Name = 'std1' THEN organic_fraud END), 0) AS std1_organic_fraud,
       coalesce(max(CASE WHEN Event_Name = 'std1' THEN clean END), 0) AS std1_clean,
       coalesce(max(CASE WHEN Event_Name = 'std1' THEN total END), 0) AS std1_total,
       coalesce(max(CASE WHEN Event_Name = 'std1' THEN fraud_pct END), 0) AS std1_fraud_pct,
       coalesce(max(CASE WHEN Event_Name = 'std1' THEN organic_fraud_pct END), 0) AS std1_organic_fraud_pct,
       coalesce(max(CASE WHEN Event_Name = 'dep300' THEN fraud END), 0) AS dep300_fraud,
       coalesce(max(CASE WHEN Event_Name = 'dep300' THEN organic_fraud END), 0) AS dep300_organic_fraud,
       coalesce(max(CASE WHEN Event_Name = 'dep300' THEN clean END), 0) AS dep300_clean,
       coalesce(max(CASE WHEN Event_Name = 'dep300' THEN total END), 0) AS dep300_total,
       coalesce(max(CASE WHEN Event_Name = 'dep300' THEN fraud_pct END), 0) AS dep300_fraud_pct,
       coalesce(max(CASE WHEN Event_Name = 'dep300' THEN organic_fraud_pct END), 0) AS dep300_organic_fraud_pct,
       coalesce(max(CASE WHEN Event_Name = 'conversionStep_[registration]_success' THEN fraud END), 0) AS reg_fraud,
       coalesce(max(CASE WHEN Event_Name = 'conversionStep_[registration]_success' THEN organic_fraud END), 0) AS reg_organic_fraud,
       coalesce(max(CASE WHEN Event_Name = 'conversionStep_[registration]_success' THEN clean END), 0) AS reg_clean,
       coalesce(max(CASE WHEN Event_Name = 'conversionStep_[registration]_success' THEN total END), 0) AS reg_total,
       coalesce(max(CASE WHEN Event_Name = 'conversionStep_[registration]_success' THEN fraud_pct END), 0) AS reg_fraud_pct,
       coalesce(max(CASE WHEN Event_Name = 'conversionStep_[registration]_success' THEN organic_fraud_pct END), 0) AS reg_organic_fraud_pct
    FROM rates GROUP BY region, model, platform, Partner
)
SELECT region, model, platform, Partner, is_total, ftd1_fraud, ftd1_organic_fraud, ftd1_clean, ftd1_total, ftd1_fraud_pct, ftd1_organic_fraud_pct, ftd2_fraud, ftd2_organic_fraud, ftd2_clean, ftd2_total, ftd2_fraud_pct, ftd2_organic_fraud_pct, std1_fraud, std1_organic_fraud, std1_clean, std1_total, std1_fraud_pct, std1_organic_fraud_pct, dep300_fraud, dep300_organic_fraud, dep300_clean, dep300_total, dep300_fraud_pct, dep300_organic_fraud_pct, reg_fraud, reg_organic_fraud, reg_clean, reg_total, reg_fraud_pct, reg_organic_fraud_pct FROM wide
