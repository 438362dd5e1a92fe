-- Partner list per report and platform.
WITH
-- @close_ctes
SELECT region, model, platform, Partner FROM partners
