-- Partner summary ranked by total within each cell.
WITH
-- @close_ctes
SELECT region, model, platform, Event_Name, Partner, fraud, organic_fraud, clean, total,
       fraud_pct, organic_fraud_pct,
       CAST(row_number() OVER (PARTITION BY region, model, platform, Event_Name
                               ORDER BY total DESC, Partner ASC) AS BIGINT) AS position
FROM rates
