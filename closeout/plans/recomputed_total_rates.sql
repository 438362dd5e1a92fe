-- Pivot totals with percentages recomputed from summed counts.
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
SELECT region, model, platform,
       CAST(sum(ftd1_fraud) AS BIGINT) AS ftd1_fraud,
       CAST(sum(ftd1_organic_fraud) AS BIGINT) AS ftd1_organic_fraud,
       CAST(sum(ftd1_clean) AS BIGINT) AS ftd1_clean,
       CAST(sum(ftd1_total) AS BIGINT) AS ftd1_total,
       round(round(sum(ftd1_fraud) / (sum(ftd1_total) + 0.0001::DOUBLE), 4) * 100, 2) AS ftd1_fraud_pct,
       round(round(sum(ftd1_organic_fraud) / (sum(ftd1_total) + 0.0001::DOUBLE), 4) * 100, 2) AS ftd1_organic_fraud_pct,
       CAST(sum(ftd2_fraud) AS BIGINT) AS ftd2_fraud,
       CAST(sum(ftd2_organic_fraud) AS BIGINT) AS ftd2_organic_fraud,
       CAST(sum(ftd2_clean) AS BIGINT) AS ftd2_clean,
       CAST(sum(ftd2_total) AS BIGINT) AS ftd2_total,
       round(round(sum(ftd2_fraud) / (sum(ftd2_total) + 0.0001::DOUBLE), 4) * 100, 2) AS ftd2_fraud_pct,
       round(round(sum(ftd2_organic_fraud) / (sum(ftd2_total) + 0.0001::DOUBLE), 4) * 100, 2) AS ftd2_organic_fraud_pct,
       CAST(sum(std1_fraud) AS BIGINT) AS std1_fraud,
       CAST(sum(std1_organic_fraud) AS BIGINT) AS std1_organic_fraud,
       CAST(sum(std1_clean) AS BIGINT) AS std1_clean,
       CAST(sum(std1_total) AS BIGINT) AS std1_total,
       round(round(sum(std1_fraud) / (sum(std1_total) + 0.0001::DOUBLE), 4) * 100, 2) AS std1_fraud_pct,
       round(round(sum(std1_organic_fraud) / (sum(std1_total) + 0.0001::DOUBLE), 4) * 100, 2) AS std1_organic_fraud_pct,
       CAST(sum(dep300_fraud) AS BIGINT) AS dep300_fraud,
       CAST(sum(dep300_organic_fraud) AS BIGINT) AS dep300_organic_fraud,
       CAST(sum(dep300_clean) AS BIGINT) AS dep300_clean,
       CAST(sum(dep300_total) AS BIGINT) AS dep300_total,
       round(round(sum(dep300_fraud) / (sum(dep300_total) + 0.0001::DOUBLE), 4) * 100, 2) AS dep300_fraud_pct,
       round(round(sum(dep300_organic_fraud) / (sum(dep300_total) + 0.0001::DOUBLE), 4) * 100, 2) AS dep300_organic_fraud_pct,
       CAST(sum(reg_fraud) AS BIGINT) AS reg_fraud,
       CAST(sum(reg_organic_fraud) AS BIGINT) AS reg_organic_fraud,
       CAST(sum(reg_clean) AS BIGINT) AS reg_clean,
       CAST(sum(reg_total) AS BIGINT) AS reg_total,
       round(round(sum(reg_fraud) / (sum(reg_total) + 0.0001::DOUBLE), 4) * 100, 2) AS reg_fraud_pct,
       round(round(sum(reg_organic_fraud) / (sum(reg_total) + 0.0001::DOUBLE), 4) * 100, 2) AS reg_organic_fraud_pct
FROM wide GROUP BY region, model, platform
