"""Decoding of raw transaction messages.

Messages arrive as ``(record_id, partition, offset, msg_key, value,
broker_ts)``, whether from a Kafka topic or a dump of it.  ``value`` is one
JSON object per message, read with the declared 13-field schema.  Fields
are read leniently: quoted numbers are accepted, unparsable numbers become
null, unknown fields are ignored.  Messages that are not one JSON object
are rejected and go to the dead-letter output.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txscreen.schemas import STRING_FIELDS, TRANSACTION_COLUMNS, WIRE_PAYLOAD

# A JSON number, or a quoted plain decimal number.
NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# An integer, or a quoted string of digits with an optional minus.
INTEGER_TEXT = r"^-?\d+\z"


def _payloads(value: Column) -> Column:
    """The fields of a message in an array of one; an empty array if the text isn't exactly one JSON object.

    The text is read as an element of a list that ends with its own checksum.
    Whatever a text holds besides one object either breaks the list or keeps
    the checksum from being the second element.
    """
    mark = F.xxhash64(value).cast("string")
    strict = {"allowSingleQuotes": "false", "allowUnquotedControlChars": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), value, F.lit(',{"end":"'), mark, F.lit('"}]')),
                         T.ArrayType(T.StructType([*WIRE_PAYLOAD.fields, T.StructField("end", T.StringType())])), strict)
    whole = F.filter(F.array(listed), lambda x: (F.size(x) == 2) & x[0].isNotNull() & (x[1]["end"] == mark))
    return F.coalesce(F.transform(whole, lambda x: x[0]), F.array())


def is_json_object(value="value") -> Column:
    """True when the text, trimmed of white space, is exactly one valid JSON object."""
    return F.size(_payloads(F.col(value) if isinstance(value, str) else value)) > 0


def _numbers_as_text(value: Column) -> Column:
    """The message with quotes around the numbers in its text fields."""
    number = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
    return F.regexp_replace(value, rf'"({"|".join(STRING_FIELDS)})"\s*:\s*({number})(?=\s*[,}}])', '"$1":"$2"')


def decode(df: DataFrame, value: str = "value") -> DataFrame:
    """Adds the 13 typed transaction fields decoded from ``value``; rows that aren't one JSON object are left out.

    Each message is parsed once: the parse feeds ``explode``, which both
    leaves rows out and hands the fields on. A parsed number loses its way of
    writing, so the rare messages with a number in a text field are read again as text.
    That choice is made before ``explode`` too, or filters on the fields would repeat it for each field.
    """
    def as_written(payload: Column) -> Column:
        # One anchored test per field is several times faster than one over the joined texts.
        number = reduce(or_, (payload[name].rlike(r"^-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?\z") for name in STRING_FIELDS))
        return F.when(number, F.get(_payloads(_numbers_as_text(F.col(value))), F.lit(0))).otherwise(payload)

    parsed = df.select("*", F.explode(F.transform(_payloads(F.col(value)), as_written)).alias("_payload"))
    cols = []
    for name in TRANSACTION_COLUMNS:
        raw = F.col("_payload")[name]
        if name == "amount":
            raw = F.when(raw.rlike(NUMBER_TEXT), raw.try_cast("double"))
        elif name == "ts":
            raw = F.when(raw.rlike(INTEGER_TEXT), raw.try_cast("bigint"))
        cols.append(raw.alias(name))
    return parsed.select(*[F.col(c) for c in df.columns], *cols)


def with_arrival(df: DataFrame, clock: str = "broker_ts") -> DataFrame:
    """Arrival time in epoch ms, from a timestamp column (the broker stamp)."""
    return df.withColumn("arrival_ms", F.unix_millis(F.col(clock)))


def parse_wire(wire: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed transactions of the accepted messages, one per ``record_id``.

    ``dedupe=False`` leaves repeated copies of a message in place for a
    caller that removes them inside its own shuffle.
    """
    typed = decode(with_arrival(wire).select("record_id", "arrival_ms", "value"))
    out = typed.select("record_id", "arrival_ms", *TRANSACTION_COLUMNS)
    return out.dropDuplicates(["record_id"]) if dedupe else out


def dead_letters(wire: DataFrame, dedupe: bool = True) -> DataFrame:
    """Messages the parser rejects, unchanged, one per ``record_id``."""
    out = wire.where(~is_json_object("value")).select(
        "record_id", "partition", "offset", "msg_key", "value", "broker_ts")
    return out.dropDuplicates(["record_id"]) if dedupe else out


def read_transactions(spark: SparkSession, fmt: str = "kafka", **options) -> DataFrame:
    """Streaming source of raw messages in the wire shape.

    With ``fmt="kafka"`` the Kafka source is used (its jar must be on the
    class path) and ``record_id`` is made from partition and offset; with a
    file format the files must already hold the wire columns.
    """
    reader = spark.readStream.format(fmt).options(**options)
    if fmt == "kafka":
        df = reader.load()
        return df.select(
            (F.col("partition").cast("bigint") * F.lit(1 << 32) + F.col("offset")).alias("record_id"),
            F.col("topic"),
            F.col("partition"),
            F.col("offset"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("value"),
            F.col("timestamp").alias("broker_ts"),
        )
    from txscreen.schemas import WIRE

    return reader.schema(WIRE).load()


__all__ = ["parse_wire", "dead_letters", "decode", "is_json_object", "with_arrival",
           "read_transactions", "STRING_FIELDS"]
