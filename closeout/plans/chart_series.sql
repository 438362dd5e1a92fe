-- Chart data per cell and partner.
WITH
-- @close_ctes
, ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY region, model, platform, Event_Name
                                      ORDER BY total DESC, Partner ASC) AS BIGINT) AS position
    FROM rates
)
SELECT region, model, platform, Event_Name, Partner, 'Fraud' AS series, CAST(fraud AS DOUBLE) AS value, position FROM ranked
UNION ALL
SELECT region, model, platform, Event_Name, Partner, 'Non-Fraud', CAST(clean AS DOUBLE), position FROM ranked
UNION ALL
SELECT region, model, platform, Event_Name, Partner, 'Fraud %', CAST(fraud_pct AS DOUBLE), position FROM ranked
