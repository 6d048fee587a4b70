"""The ad log's fixed, positional 85-column layout.

A raw log line carries these fields in exactly this order, separated by commas; the
typed table keeps the same order and names. Position 22 is called ``longitude`` here;
older writers named it ``long`` and the readers accept both.
"""

from __future__ import annotations

from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

S, I, D = "string", "int", "double"

# Field names and types of the ad log, in raw-line position order (0 to 84).
AD_LOG_FIELDS: list[tuple[str, str]] = [
    ("sessionid", S), ("advertisersid", I), ("adorderid", I), ("adcreativeid", I),
    ("adplatformproviderid", I), ("sdkversion", S), ("adplatformkey", S), ("putinmodeltype", I),
    ("requestmode", I), ("adprice", D), ("adppprice", D), ("requestdate", S), ("ip", S),
    ("appid", S), ("appname", S), ("uuid", S), ("device", S), ("client", I), ("osversion", S),
    ("density", S), ("pw", I), ("ph", I), ("longitude", S), ("lat", S), ("provincename", S),
    ("cityname", S), ("ispid", I), ("ispname", S), ("networkmannerid", I),
    ("networkmannername", S), ("iseffective", I), ("isbilling", I), ("adspacetype", I),
    ("adspacetypename", S), ("devicetype", I), ("processnode", I), ("apptype", I),
    ("district", S), ("paymode", I), ("isbid", I), ("bidprice", D), ("winprice", D),
    ("iswin", I), ("cur", S), ("rate", D), ("cnywinprice", D), ("imei", S), ("mac", S),
    ("idfa", S), ("openudid", S), ("androidid", S), ("rtbprovince", S), ("rtbcity", S),
    ("rtbdistrict", S), ("rtbstreet", S), ("storeurl", S), ("realip", S), ("isqualityapp", I),
    ("bidfloor", D), ("aw", I), ("ah", I), ("imeimd5", S), ("macmd5", S), ("idfamd5", S),
    ("openudidmd5", S), ("androididmd5", S), ("imeisha1", S), ("macsha1", S), ("idfasha1", S),
    ("openudidsha1", S), ("androididsha1", S), ("uuidunknow", S), ("userid", S), ("iptype", I),
    ("initbidprice", D), ("adpayment", D), ("agentrate", D), ("lomarkrate", D), ("adxrate", D),
    ("title", S), ("keywords", S), ("tagid", S), ("callbackdate", S), ("channelid", S),
    ("mediatype", I),
]

FIELD_COUNT = len(AD_LOG_FIELDS)

_SPARK_TYPES = {S: StringType(), I: IntegerType(), D: DoubleType()}


def ad_log_schema() -> StructType:
    """The typed ad log as a Spark schema, every column nullable."""
    return StructType([StructField(n, _SPARK_TYPES[t], True) for n, t in AD_LOG_FIELDS])


def position_of(name: str) -> int:
    """Raw-line position (from 0) of a named field."""
    for i, (n, _) in enumerate(AD_LOG_FIELDS):
        if n == name:
            return i
    raise KeyError(name)


def numeric_fields() -> list[tuple[int, str, str]]:
    """(position, name, type) of every int and double field, in position order."""
    return [(i, n, t) for i, (n, t) in enumerate(AD_LOG_FIELDS) if t != S]
