"""Column lists and declared schemas of the attribution feeds and report tables.

Names are kept exactly as the attribution platform delivers them, so real exports load
unchanged; columns this library derives are snake_case.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 in-app event columns the monthly close reads, in warehouse order.
EVENT_COLUMNS = (
    "Attributed_Touch_Type", "Attributed_Touch_Time", "Install_Time", "Event_Time",
    "Event_Name", "Cost_Model", "Cost_Value", "Cost_Currency", "Event_Source", "Partner",
    "Media_Source", "Channel", "Campaign", "Campaign_ID", "Adset", "Adset_ID", "Ad", "Ad_ID",
    "Ad_Type", "Site_ID", "Country_Code", "DMA", "Carrier", "AppsFlyer_ID", "IMEI",
    "App_ID", "Attribution_Lookback", "Match_Type",
)

EVENT_TIME_COLUMNS = ("Attributed_Touch_Time", "Install_Time", "Event_Time")

# The five conversion events of the report and the short label each has in the pivot.
CONVERSION_EVENTS = ("ftd1", "ftd2", "std1", "dep300", "conversionStep_[registration]_success")
EVENT_LABELS = {
    "ftd1": "ftd1",
    "ftd2": "ftd2",
    "std1": "std1",
    "dep300": "dep300",
    "conversionStep_[registration]_success": "reg",
}

PLATFORMS = ("Android", "iOS")
REGIONS = ("ALL", "RU")
MODELS = ("NEW", "OLD")

# Fraud export columns kept after the discarded ones are dropped, in export order.
FLAG_KEPT_COLUMNS = (
    "Attributed_Touch_Type", "Attributed_Touch_Time", "Install_Time", "Event_Time",
    "Event_Name", "Partner", "Media_Source", "Channel", "Campaign", "Campaign_ID", "Adset",
    "Adset_ID", "Ad", "Ad_ID", "Ad_Type", "Site_ID", "Country_Code", "DMA", "Carrier",
    "AppsFlyer_ID", "IMEI", "App_ID", "Attribution_Lookback", "Match_Type",
    "Rejected_Reason", "Rejected_Reason_Value", "Detection_Date", "Fraud_Reason",
    "Blocked_Reason",
)

# Export columns that must be present and are discarded (device ids, IPs, long URLs),
# named as in the export header with each space written as '_'.
FLAG_REQUIRED_DROP_COLUMNS = (
    "Language", "Original_URL", "Is_Receipt_Validated", "Retargeting_Conversion_Type",
    "Reengagement_Window", "Event_Revenue_Currency", "App_Name", "User_Agent",
    "HTTP_Referrer", "SDK_Version", "OS_Version", "State", "IP", "Postal_Code",
    "Customer_User_ID", "Android_ID", "Advertising_ID", "IDFV", "IDFA", "App_Version",
    "Event_Value", "Event_Revenue", "Platform", "Operator", "Region", "City",
    "Is_Retargeting", "Is_Primary_Attribution", "Keywords", "Sub_Site_ID", "Sub_Param_1",
    "Sub_Param_2", "Sub_Param_3", "Sub_Param_4", "Sub_Param_5", "WIFI", "Device_Type",
    "Bundle_ID",
)

# Export columns that only some layouts carry; dropped where present.
FLAG_OPTIONAL_DROP_COLUMNS = (
    "Fraud_Sub_Reason", "Store_Product_Page", "Event_Revenue_RUB", "Event_Revenue_USD",
    "Device_Model", "Device_Category",
)

# The seven flag columns the report uses.
FLAG_REPORT_COLUMNS = (
    "AppsFlyer_ID", "Attributed_Touch_Time", "Install_Time", "Fraud_Reason", "Event_Name",
    "Detection_Date", "Rejected_Reason_Value",
)

# Flag columns the selection and report steps read, besides row order and platform.
FLAG_SCAN_COLUMNS = (
    "AppsFlyer_ID", "Event_Name", "Event_Time", "Install_Time", "Attributed_Touch_Time",
    "Country_Code", "Fraud_Reason", "Rejected_Reason", "Rejected_Reason_Value",
    "Detection_Date",
)

FLAG_TIME_COLUMNS = ("Event_Time", "Install_Time", "Attributed_Touch_Time")
FLAG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Text that a CSV reader with pandas defaults turns into a missing value.
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Flag columns that the null-token audit inspects.
FLAG_AUDIT_COLUMNS = (
    "AppsFlyer_ID", "Event_Name", "Event_Time", "Install_Time", "Attributed_Touch_Time",
    "Country_Code", "Fraud_Reason", "Rejected_Reason_Value", "Detection_Date",
)

CELL = ("region", "model", "platform", "Event_Name")
REPORT = ("region", "model")
MEASURES = ("fraud", "organic_fraud", "clean", "total", "fraud_pct", "organic_fraud_pct")
COUNT_MEASURES = ("fraud", "organic_fraud", "clean", "total")

_TS = T.TimestampNTZType()
_STR = T.StringType()


def event_schema() -> T.StructType:
    """Schema of a delivered event row: sequence, 28 event columns, platform, shard suffix."""
    fields = [T.StructField("row_seq", T.LongType())]
    for name in EVENT_COLUMNS:
        fields.append(T.StructField(name, _TS if name in EVENT_TIME_COLUMNS else _STR))
    fields.append(T.StructField("platform", _STR))
    fields.append(T.StructField("table_suffix", _STR))
    return T.StructType(fields)


def event_table_schema() -> T.StructType:
    """Schema of the loaded event table: delivered row plus its shard day."""
    return T.StructType(event_schema().fields + [T.StructField("shard_date", T.DateType())])


def flag_table_schema() -> T.StructType:
    """Schema of the typed flag table: platform, row order and the 29 kept columns."""
    fields = [T.StructField("platform", _STR), T.StructField("row_seq", T.LongType())]
    for name in FLAG_KEPT_COLUMNS:
        fields.append(T.StructField(name, _TS if name in FLAG_TIME_COLUMNS else _STR))
    return T.StructType(fields)


USER_FLAG_COLUMNS = (
    "flag_Attributed_Touch_Time", "flag_Install_Time", "Fraud_Reason", "flag_Event_Name",
    "Detection_Date", "Rejected_Reason_Value",
)


def user_table_schema() -> T.StructType:
    """Schema of the user table: cell labels, 28 event columns and six flag columns."""
    fields = [T.StructField(c, _STR) for c in ("region", "model", "platform")]
    for name in EVENT_COLUMNS:
        fields.append(T.StructField(name, _TS if name in EVENT_TIME_COLUMNS else _STR))
    for name in USER_FLAG_COLUMNS:
        timed = name in ("flag_Attributed_Touch_Time", "flag_Install_Time")
        fields.append(T.StructField(name, _TS if timed else _STR))
    return T.StructType(fields)


def pivot_measure_columns() -> list[str]:
    """The 30 pivot measure names: label-major, measure-minor."""
    return [f"{EVENT_LABELS[e]}_{m}" for e in CONVERSION_EVENTS for m in MEASURES]
