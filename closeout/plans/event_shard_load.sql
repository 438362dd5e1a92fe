-- Every delivered row with its shard day.
WITH
-- @close_ctes
SELECT * FROM ev
