-- Partner used by the report for each (Partner, Media_Source) pair.
SELECT DISTINCT Partner, Media_Source,
       CASE WHEN Partner IS NULL AND suffix(Media_Source, '_int') THEN Media_Source ELSE Partner END AS partner_filled
FROM inapp_events
