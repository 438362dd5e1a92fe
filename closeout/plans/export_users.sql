-- The user table of every cell.
WITH
-- @close_ctes
SELECT region, model, platform, Attributed_Touch_Type, Attributed_Touch_Time, Install_Time, Event_Time, Event_Name, Cost_Model, Cost_Value, Cost_Currency, Event_Source, Partner, Media_Source, Channel, Campaign, Campaign_ID, Adset, Adset_ID, Ad, Ad_ID, Ad_Type, Site_ID, Country_Code, DMA, Carrier, AppsFlyer_ID, IMEI, App_ID, Attribution_Lookback, Match_Type, flag_Attributed_Touch_Time, flag_Install_Time, Fraud_Reason, flag_Event_Name, Detection_Date, Rejected_Reason_Value FROM users
