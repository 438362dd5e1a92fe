-- Partner names that differ only in case or surrounding space.
WITH named AS (
    SELECT CASE WHEN Partner IS NULL AND suffix(Media_Source, '_int') THEN Media_Source ELSE Partner END AS Partner
    FROM inapp_events
), per_value AS (
    SELECT Partner, count(*) AS n FROM named WHERE Partner IS NOT NULL GROUP BY ALL
)
SELECT lower(regexp_replace(Partner, '^\s+|\s+$', '', 'g')) AS norm,
       CAST(count(*) AS BIGINT) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM per_value GROUP BY 1 HAVING count(*) >= 2
