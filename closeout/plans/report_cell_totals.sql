-- Summary totals per report.
WITH
-- @close_ctes
, reports AS (SELECT * FROM (VALUES ('ALL', 'NEW'), ('ALL', 'OLD'), ('RU', 'NEW'), ('RU', 'OLD')) t(region, model))
SELECT r.region, r.model, CAST(count(s.Partner) AS BIGINT) AS summary_rows,
       CAST(coalesce(sum(s.fraud), 0) AS BIGINT) AS fraud, CAST(coalesce(sum(s.organic_fraud), 0) AS BIGINT) AS organic_fraud,
       CAST(coalesce(sum(s.clean), 0) AS BIGINT) AS clean, CAST(coalesce(sum(s.total), 0) AS BIGINT) AS total
FROM reports r LEFT JOIN rates s ON s.region = r.region AND s.model = r.model
GROUP BY ALL
