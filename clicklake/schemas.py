"""Declared schemas of the lake tables.

The message table is nested (13 top-level columns, nine of them structs) and
partitioned by the arrival day ``event_date``; the fact table is flat with one
row per event and experiment.  Declaring them here means no job ever pays for
schema inference, and every reader types the data the same way.
"""

from __future__ import annotations

from pyspark.sql import types as T

PARTITION_COLUMN = "event_date"

_STR, _INT, _LONG, _DBL, _BOOL = (
    T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
)
_EXTRA = T.MapType(_STR, _STR)

def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])

def _strings(*names: str) -> list[tuple[str, T.DataType]]:
    return [(name, _STR) for name in names]

MESSAGE_SCHEMA: T.StructType = _struct(
    ("action_type", _STR),
    ("site_common", _struct(*_strings("site_name", "currency", "spm", "language"))),
    ("super_properties", _struct(*_strings(
        "AppBuilderNumber", "ApiVersion", "OSVersion", "AppVersion", "GooglePlayServices",
        "Model", "Brand", "DistinctID"))),
    ("event_common", _struct(
        ("spm", _STR), ("timestamp", _LONG),
        ("experiments", T.ArrayType(_struct(("group_id", _INT), ("experiment_id", _INT)))))),
    ("module", _struct(("extra", _EXTRA), ("list_len", _INT), ("list_index", _INT),
                       ("object_id", _STR))),
    ("traffic_common", _struct(*_strings(
        "utm_content", "utm_source", "utm_keyword", "utm_campaign", "utm_medium"))),
    ("page", _struct(("page_open_id", _STR), ("click_spm", _STR), ("extra", _EXTRA),
                     ("app_open", _STR), ("app_webview_os", _STR), ("click_id", _STR),
                     ("is_first_enter", _BOOL), ("object_id", _STR))),
    ("logger", _struct(("platform", _STR), ("request_id", _STR), ("uid", _STR),
                       ("timestamp", _LONG), ("app_ver", _STR), ("service_name", _STR),
                       ("device_id", _STR), ("user_agent", _STR))),
    ("event_type", _STR),
    ("item", _struct(("extra", _EXTRA), ("object_id", _STR))),
    ("session_id", _STR),
    ("duration", _INT),
    ("completion", _struct(
        ("module_attr", _struct(
            ("ActivityGMV", _DBL), ("ZeroActivity", _BOOL), ("ActivityName", _STR),
            ("VerticalType", _STR), ("ActivityCityID", _INT), ("ActivityCountryID", _INT),
            ("CategoryID", _INT))),
        ("user_attr", _struct(*_strings("RegisterMethod", "PartnerChannel", "BackendCountry"))),
        ("page_attr", _struct(
            ("ActivityGMV", _DBL), ("ZeroActivity", _BOOL), ("PromoCodeUsed", _DBL),
            ("CreditsUsed", _INT), ("Quantity", _INT), ("PromoCodeType", _STR),
            ("ActivityID", _STR), ("GiftCardUsed", _INT), ("tdemoFlexBuy", _BOOL),
            ("VerticalType", _STR), ("PromoCodeBatchID", _INT), ("ActivityCityID", _STR),
            ("tdemoFlexAvailable", _BOOL), ("PaymentMethod", _STR), ("ActivityCountryID", _STR),
            ("PackageID", _STR), ("CategoryID", _STR), ("GMV", _INT))),
        ("traffic_retain", _BOOL), ("ip_country_code", _STR), ("login_status", _BOOL),
        ("ip_address", _STR))),
)
MESSAGE_DDL: str = MESSAGE_SCHEMA.simpleString()[len("struct<"):-1]
MESSAGE_TABLE_SCHEMA: T.StructType = T.StructType(
    MESSAGE_SCHEMA.fields + [T.StructField(PARTITION_COLUMN, _STR)]
)

# The flat fact table: one row per event and experiment assignment.
FACT_SCHEMA: T.StructType = _struct(
    ("unique_id", _STR), ("event_type", _STR), ("action_type", _STR), ("ts", _LONG),
    ("device_id", _STR), ("platform", _STR), ("ip_country_code", _STR), ("login_status", _BOOL),
    ("page", _STR), ("page_obj_id", _STR), ("module", _STR), ("module_obj_id", _STR),
    ("module_list_index", _INT), ("item", _STR), ("item_obj_id", _STR),
    ("exp_group_id", _INT), ("exp_id", _INT),
)
FACT_DDL: str = FACT_SCHEMA.simpleString()[len("struct<"):-1]
FACT_COLUMNS: list[str] = FACT_SCHEMA.fieldNames()
FACT_TABLE_SCHEMA: T.StructType = T.StructType(
    FACT_SCHEMA.fields + [T.StructField(PARTITION_COLUMN, T.StringType())]
)

# Byte widths of the serving table's bounded strings (UTF-8 bytes, not characters).
SERVING_WIDTHS: dict[str, int] = {
    "unique_id": 64,
    "event_type": 32,
    "action_type": 32,
    "device_id": 64,
    "platform": 64,
    "ip_country_code": 16,
    "page": 64,
    "page_obj_id": 64,
    "module": 64,
    "module_obj_id": 64,
    "item": 64,
    "item_obj_id": 64,
}

# Stream record layouts, as read from the sharded event stream and the topics.
EVENT_STREAM_DDL = (
    "sequence_number string, shard_id string, partition_key string, "
    "approximate_arrival_ts timestamp, data binary"
)
TOPIC_RECORD_DDL = (
    "topic string, partition int, offset bigint, timestamp timestamp, "
    "timestamp_type int, key binary, value binary"
)
ALARM_DDL = "id string, alarm_id string, trck_id string"
PROFILE_DDL = "uid string, category_id string, event_count bigint, last_ts bigint"
