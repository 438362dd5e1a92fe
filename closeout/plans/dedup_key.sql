-- Text key of user and event name.
SELECT DISTINCT AppsFlyer_ID, Event_Name, AppsFlyer_ID || Event_Name AS undup FROM inapp_events
