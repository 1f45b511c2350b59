"""Message archives: one row per archived topic message.

An archive has the columns ``seq`` (global arrival order), ``kafka_partition``,
``kafka_offset``, ``ts``, ``msg_key`` and ``msg_value`` (the JSON payload).
The same message may be archived more than once; copies share ``seq`` and are
identical in every column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVE_COLUMNS = ["seq", "kafka_partition", "kafka_offset", "ts", "msg_key", "msg_value"]
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", **STRICT_JSON}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_malformed(value: Column, parsed: Column) -> Column:
    """True when ``value`` is not one complete JSON object.

    ``from_json`` in permissive mode fills the corrupt-record field for cut-off
    text, arrays and scalars, and returns null for blank text. An object that it
    has read ends with a closing brace; if the text has only one, as its last
    character, nothing can follow, and the text need not be read again.
    """
    ends_there = value.startswith("{") & (F.instr(value, "}") == F.length(value))
    return parsed.isNull() | parsed["_corrupt"].isNotNull() | ~(ends_there | is_one_json_value(value))


def is_one_json_value(text: Column) -> Column:
    """True when ``text`` is one JSON value and nothing else.

    ``from_json`` stops after the first value. Put before another element of an
    array and behind one, the text must count as one element each time: text
    after the value that closes the array early is caught by the one or the other.
    """
    before, behind = F.concat(F.lit("["), text, F.lit(",0]")), F.concat(F.lit("[0,"), text, F.lit("]"))
    return F.coalesce((F.json_array_length(before) == 2) & (F.json_array_length(behind) == 2), F.lit(False))


def to_long(text: Column) -> Column:
    """Read a JSON number or numeric string as BIGINT, truncated toward zero.

    Text that isn't a whole number goes through a wide decimal: a direct cast to
    an integral type rounds or rejects fractional text. Null when the text is not numeric or the number is
    out of range.
    """
    return F.coalesce(text.try_cast("long"), text.try_cast("decimal(38,18)").try_cast("long"))


def compact(archive: DataFrame) -> DataFrame:
    """One row per message: archive copies share ``seq`` and are identical."""
    return archive.dropDuplicates(["seq"])


def offset_gaps(archive: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct offsets and missing offsets.

    Copies of a message carry the same offset, so distinct offsets count each
    message once. A two-level aggregate (distinct offsets, then per partition)
    stays partial and spreads a large partition over many tasks.
    """
    distinct_offsets = archive.select("kafka_partition", "kafka_offset").distinct()
    per_partition = distinct_offsets.groupBy("kafka_partition").agg(
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
        F.count(F.lit(1)).alias("messages"),
    )
    return per_partition.select(
        "kafka_partition",
        "min_offset",
        "max_offset",
        "messages",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
    )
