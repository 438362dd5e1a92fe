-- Rows of the December shards plus the extra day.
WITH
-- @close_ctes
SELECT * FROM scanned
