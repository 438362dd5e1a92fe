-- Previous calendar month of each event date.
SELECT d, CAST(date_trunc('month', d) - INTERVAL 1 MONTH AS DATE) AS month_start,
       CAST(date_trunc('month', d) - INTERVAL 1 DAY AS DATE) AS month_end
FROM (SELECT DISTINCT CAST(Event_Time AS DATE) AS d FROM inapp_events WHERE Event_Time IS NOT NULL)
