-- Delivered rows of the five conversion events.
SELECT * FROM inapp_events WHERE Event_Name IN ('ftd1', 'ftd2', 'std1', 'dep300', 'conversionStep_[registration]_success')
