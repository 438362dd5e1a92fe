-- First attributed conversion event per user and cell.
WITH
-- @close_ctes
SELECT region, model, platform, Event_Name, AppsFlyer_ID, row_seq, Event_Time, Install_Time, Partner, Media_Source, Country_Code FROM first_ev
