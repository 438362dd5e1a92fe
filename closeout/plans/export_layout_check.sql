-- Each export header checked against the expected layout, name by name.
WITH expected(column_name, kind) AS (
    VALUES
        ('Language', 'required_drop'),
        ('Original_URL', 'required_drop'),
        ('Is_Receipt_Validated', 'required_drop'),
        ('Retargeting_Conversion_Type', 'required_drop'),
        ('Reengagement_Window', 'required_drop'),
        ('Event_Revenue_Currency', 'required_drop'),
        ('App_Name', 'required_drop'),
        ('User_Agent', 'required_drop'),
        ('HTTP_Referrer', 'required_drop'),
        ('SDK_Version', 'required_drop'),
        ('OS_Version', 'required_drop'),
        ('State', 'required_drop'),
        ('IP', 'required_drop'),
        ('Postal_Code', 'required_drop'),
        ('Customer_User_ID', 'required_drop'),
        ('Android_ID', 'required_drop'),
        ('Advertising_ID', 'required_drop'),
        ('IDFV', 'required_drop'),
        ('IDFA', 'required_drop'),
        ('App_Version', 'required_drop'),
        ('Event_Value', 'required_drop'),
        ('Event_Revenue', 'required_drop'),
        ('Platform', 'required_drop'),
        ('Operator', 'required_drop'),
        ('Region', 'required_drop'),
        ('City', 'required_drop'),
        ('Is_Retargeting', 'required_drop'),
        ('Is_Primary_Attribution', 'required_drop'),
        ('Keywords', 'required_drop'),
        ('Sub_Site_ID', 'required_drop'),
        ('Sub_Param_1', 'required_drop'),
        ('Sub_Param_2', 'required_drop'),
        ('Sub_Param_3', 'required_drop'),
        ('Sub_Param_4', 'required_drop'),
        ('Sub_Param_5', 'required_drop'),
        ('WIFI', 'required_drop'),
        ('Device_Type', 'required_drop'),
        ('Bundle_ID', 'required_drop'),
        ('Fraud_Sub_Reason', 'optional_drop'),
        ('Store_Product_Page', 'optional_drop'),
        ('Event_Revenue_RUB', 'optional_drop'),
        ('Event_Revenue_USD', 'optional_drop'),
        ('Device_Model', 'optional_drop'),
        ('Device_Category', 'optional_drop'),
        ('Attributed_Touch_Type', 'kept'),
        ('Attributed_Touch_Time', 'kept'),
        ('Install_Time', 'kept'),
        ('Event_Time', 'kept'),
        ('Event_Name', 'kept'),
        ('Partner', 'kept'),
        ('Media_Source', 'kept'),
        ('Channel', 'kept'),
        ('Campaign', 'kept'),
        ('Campaign_ID', 'kept'),
        ('Adset', 'kept'),
        ('Adset_ID', 'kept'),
        ('Ad', 'kept'),
        ('Ad_ID', 'kept'),
        ('Ad_Type', 'kept'),
        ('Site_ID', 'kept'),
        ('Country_Code', 'kept'),
        ('DMA', 'kept'),
        ('Carrier', 'kept'),
        ('AppsFlyer_ID', 'kept'),
        ('IMEI', 'kept'),
        ('App_ID', 'kept'),
        ('Attribution_Lookback', 'kept'),
        ('Match_Type', 'kept'),
        ('Rejected_Reason', 'kept'),
        ('Rejected_Reason_Value', 'kept'),
        ('Detection_Date', 'kept'),
        ('Fraud_Reason', 'kept'),
        ('Blocked_Reason', 'kept')
),
exports(table_name) AS (VALUES ('fraud_inapps_android'), ('fraud_inapps_ios')),
present AS (
    SELECT table_name, replace(column_name, ' ', '_') AS column_name
    FROM duckdb_columns()
    WHERE table_name IN ('fraud_inapps_android', 'fraud_inapps_ios') AND column_name <> 'row_seq'
),
wanted AS (SELECT x.table_name, e.column_name, e.kind FROM exports x CROSS JOIN expected e)
SELECT coalesce(w.table_name, p.table_name) AS table_name,
       coalesce(w.column_name, p.column_name) AS column_name,
       coalesce(w.kind, 'extra') AS kind,
       p.column_name IS NOT NULL AS present,
       p.column_name IS NOT NULL OR coalesce(w.kind, 'extra') IN ('optional_drop', 'extra') AS ok
FROM wanted w
FULL OUTER JOIN present p ON p.table_name = w.table_name AND p.column_name = w.column_name
