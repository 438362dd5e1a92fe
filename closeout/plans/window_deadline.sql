-- End of the conversion window of each install time.
SELECT DISTINCT Install_Time, Install_Time + INTERVAL 720 HOUR AS deadline FROM inapp_events WHERE Install_Time IS NOT NULL
