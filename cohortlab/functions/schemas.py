"""Declared schemas of the raw inputs.

The log is read with a declared schema so that a folder lacking a payload
column reads it as null instead of failing or changing types.
"""

from pyspark.sql import types as T

# Core columns of one event-log row.
LOG_CORE_FIELDS = [
    T.StructField("channeluserid", T.StringType()),
    T.StructField("logid", T.IntegerType()),
    T.StructField("logdetailid", T.IntegerType()),
    T.StructField("now_2", T.TimestampNTZType()),
]

# Payload columns, set only for the event types that carry them.
LOG_LONG_PAYLOAD = [
    "usecash", "mycash", "buyinvalue",
    "usepoint", "mypoint", "getpoint", "totalmypoint", "prevtotalmypoint",
    "itemidx", "socialtype", "boxidx", "characteridx",
    "result", "tournamenttype", "tournamentchannel", "buyintype",
    "prevgender", "updategender",
]
LOG_TEXT_PAYLOAD = [
    "r_key", "hashed_talk_user_id",
    "prevnickname", "updatenickname", "prevequipitems", "updateequipitems",
]

# Folder columns: the delivery day and hour the row was filed under.
FOLDER_FIELDS = [
    T.StructField("dt", T.StringType()),
    T.StructField("hh", T.StringType()),
]

LOG_CONTENT_SCHEMA = T.StructType(
    LOG_CORE_FIELDS
    + [T.StructField(c, T.LongType()) for c in LOG_LONG_PAYLOAD]
    + [T.StructField(c, T.StringType()) for c in LOG_TEXT_PAYLOAD]
)

GAME_LOG_SCHEMA = T.StructType(LOG_CONTENT_SCHEMA.fields + FOLDER_FIELDS)

LOG_CONTENT_COLUMNS = [f.name for f in LOG_CONTENT_SCHEMA.fields]
GAME_LOG_COLUMNS = [f.name for f in GAME_LOG_SCHEMA.fields]

USER_INFO_SCHEMA = T.StructType([
    T.StructField("channeluserid", T.StringType()),
    T.StructField("datedt", T.StringType()),
    T.StructField("login_time", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

USER_CURRENCY_SCHEMA = T.StructType([
    T.StructField("datedt", T.StringType()),
    T.StructField("channeluserid", T.StringType()),
    T.StructField("mycash", T.LongType()),
    T.StructField("mypoint", T.LongType()),
    T.StructField("chargecash", T.LongType()),
    T.StructField("usecash", T.LongType()),
    T.StructField("usepoint", T.LongType()),
])
