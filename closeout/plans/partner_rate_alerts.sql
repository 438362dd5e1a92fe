-- Partners whose monthly fraud rate rose by more than 5 points, with at least 20 users in both months.
WITH
-- @backfill_ctes
, monthly AS (
    SELECT period_start, region, model, Partner, CAST(sum(fraud) AS BIGINT) AS fraud, CAST(sum(total) AS BIGINT) AS total,
           round(round(sum(fraud) / (sum(total) + 0.0001::DOUBLE), 4) * 100, 2) AS fraud_pct
    FROM rates GROUP BY ALL
)
SELECT cur.period_start, cur.region, cur.model,
       CAST(row_number() OVER (PARTITION BY cur.period_start, cur.region, cur.model
                               ORDER BY round(cur.fraud_pct - prev.fraud_pct, 2) DESC, cur.total DESC, cur.Partner) AS INTEGER) AS position,
       cur.Partner, prev.fraud AS prev_fraud, prev.total AS prev_total, prev.fraud_pct AS prev_fraud_pct,
       cur.fraud, cur.total, cur.fraud_pct, round(cur.fraud_pct - prev.fraud_pct, 2) AS rise
FROM monthly cur
JOIN monthly prev
  ON prev.period_start = CAST(cur.period_start - INTERVAL 1 MONTH AS DATE)
 AND prev.region = cur.region AND prev.model = cur.model AND prev.Partner = cur.Partner
WHERE round(cur.fraud_pct - prev.fraud_pct, 2) > 5 AND cur.total >= 20 AND prev.total >= 20
