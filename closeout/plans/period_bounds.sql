-- Bounds of each calendar month with events.
SELECT period_start, last_day(period_start) AS period_end, CAST(last_day(period_start) + INTERVAL 1 DAY AS DATE) AS period_end_excl
FROM (SELECT DISTINCT CAST(date_trunc('month', Event_Time) AS DATE) AS period_start FROM inapp_events WHERE Event_Time IS NOT NULL)
