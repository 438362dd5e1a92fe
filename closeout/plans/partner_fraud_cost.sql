-- Cost of first converters and of fraudulent ones, per partner and currency.
WITH
-- @close_ctes
, priced AS (
    SELECT *, CASE WHEN regexp_full_match(Cost_Value, '[0-9]+(\.[0-9]+)?') THEN CAST(Cost_Value AS DOUBLE) END AS price
    FROM users WHERE Partner IS NOT NULL
)
SELECT region, model, platform, Event_Name, Partner, Cost_Currency, count(*) AS users, count(Fraud_Reason) AS fraud_users,
       count(*) - count(price) AS unpriced, coalesce(sum(price), 0) AS cost,
       coalesce(sum(price) FILTER (WHERE Fraud_Reason IS NOT NULL), 0) AS fraud_cost
FROM priced GROUP BY ALL
