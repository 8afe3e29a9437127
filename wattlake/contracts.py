"""Table contracts of the lake: column names, types and limits.

One explicit contract per table replaces schema inference.  Output names are
lower case.  Transaction codes are text, because codes such as '013' and
'13' or 'NA' are different codes; values are doubles throughout.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten business columns of an observation, in declared order.
OBSERVATION_COLUMNS = [
    "freq",
    "ref_area",
    "commodity",
    "transaction",
    "unit_measure",
    "time_period",
    "value",
    "unit_mult",
    "obs_status",
    "conversion_factor",
]

# The key of an observation (its grain): one value per series and period.
OBSERVATION_KEY = ["freq", "ref_area", "commodity", "transaction", "time_period"]

# A series, for time-series analytics over stored observations.
SERIES_KEY = ["ref_area", "commodity", "transaction"]

# Text columns of the silver observation table and their length limit.
TEXT_LIMIT = 255
OBSERVATION_TEXT_COLUMNS = ["freq", "commodity", "transaction", "unit_measure", "obs_status"]
ISO_CODE_LIMIT = 3

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("freq", T.StringType()),
        T.StructField("ref_area", T.IntegerType()),
        T.StructField("commodity", T.StringType()),
        T.StructField("transaction", T.StringType()),
        T.StructField("unit_measure", T.StringType()),
        T.StructField("time_period", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit_mult", T.IntegerType()),
        T.StructField("obs_status", T.StringType()),
        T.StructField("conversion_factor", T.DoubleType()),
    ]
)

SILVER_OBSERVATION_SCHEMA = T.StructType([T.StructField("id", T.LongType()), *OBSERVATION_SCHEMA.fields])

# The electricity feed payload, every key read as text first.
PAYLOAD_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in OBSERVATION_COLUMNS])

# Columns of a landed feed line (one JSON-lines record with its envelope).
FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("ab_id", T.StringType()),
        T.StructField("emitted_at", T.TimestampType()),
        T.StructField("feed_file", T.StringType()),
        T.StructField("file_modified_at", T.TimestampType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("data", T.StringType()),
    ]
)

COUNTRY_SCHEMA = T.StructType(
    [
        T.StructField("m49code", T.IntegerType()),
        T.StructField("countryorarea", T.StringType()),
        T.StructField("isoalpha3code", T.StringType()),
    ]
)

# Gold wide table, in published column order.
WIDE_COLUMNS = [
    "id",
    "freq",
    "country_name",
    "country_codes",
    "commodity_code",
    "commodity_name",
    "transaction_code",
    "transaction_name",
    "unit_measure",
    "time_period",
    "value",
    "obs_status",
]

# The feeds a landing is made of.
FEEDS = ["electricity", "commodity", "transaction", "iso"]
CODE_LIST_FEEDS = ["commodity", "transaction", "iso"]
