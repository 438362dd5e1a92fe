-- Each partner's monthly total and fraud rate beside those of the calendar month before.
WITH
-- @backfill_ctes
SELECT cur.period_start, cur.region, cur.model, cur.platform, cur.Event_Name, cur.Partner,
       cur.total, cur.fraud_pct, prev.total AS prev_total, prev.fraud_pct AS prev_fraud_pct,
       round(cur.fraud_pct - prev.fraud_pct, 2) AS fraud_pct_change
FROM rates cur
LEFT JOIN rates prev
  ON prev.period_start = CAST(cur.period_start - INTERVAL 1 MONTH AS DATE)
 AND prev.region = cur.region AND prev.model = cur.model AND prev.platform = cur.platform
 AND prev.Event_Name = cur.Event_Name AND prev.Partner = cur.Partner
