-- Export lines with the kept columns as raw text.
SELECT 'Android' AS platform, row_seq, Attributed_Touch_Type, Attributed_Touch_Time, Install_Time, Event_Time, Event_Name, Partner, Media_Source, Channel, Campaign, Campaign_ID, Adset, Adset_ID, Ad, Ad_ID, Ad_Type, Site_ID, Country_Code, DMA, Carrier, AppsFlyer_ID, IMEI, App_ID, Attribution_Lookback, Match_Type, Rejected_Reason, Rejected_Reason_Value, Detection_Date, Fraud_Reason, Blocked_Reason FROM fraud_inapps_android
UNION ALL
SELECT 'iOS' AS platform, row_seq, Attributed_Touch_Type, Attributed_Touch_Time, Install_Time, Event_Time, Event_Name, Partner, Media_Source, Channel, Campaign, Campaign_ID, Adset, Adset_ID, Ad, Ad_ID, Ad_Type, Site_ID, Country_Code, DMA, Carrier, AppsFlyer_ID, IMEI, App_ID, Attribution_Lookback, Match_Type, Rejected_Reason, Rejected_Reason_Value, Detection_Date, Fraud_Reason, Blocked_Reason FROM fraud_inapps_ios
