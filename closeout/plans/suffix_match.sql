-- Whether each media source names an integrated partner.
SELECT DISTINCT Media_Source, suffix(Media_Source, '_int') AS is_int FROM inapp_events
