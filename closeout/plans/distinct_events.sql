-- Delivered event rows with exact repeats removed.
SELECT Attributed_Touch_Type, Attributed_Touch_Time, Install_Time, Event_Time, Event_Name, Cost_Model, Cost_Value, Cost_Currency, Event_Source, Partner, Media_Source, Channel, Campaign, Campaign_ID, Adset, Adset_ID, Ad, Ad_ID, Ad_Type, Site_ID, Country_Code, DMA, Carrier, AppsFlyer_ID, IMEI, App_ID, Attribution_Lookback, Match_Type, platform, min(row_seq) AS row_seq
FROM inapp_events
GROUP BY ALL
