-- Counts per listed partner and cell.
WITH
-- @close_ctes
SELECT region, model, platform, Event_Name, Partner, fraud, organic_fraud, clean, total FROM counts
