-- Listed partners crossed with the conversion events, with user totals.
WITH
-- @close_ctes
SELECT region, model, platform, Partner, Event_Name, total FROM counts
