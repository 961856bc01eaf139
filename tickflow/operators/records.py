"""Topic records (Kafka-shaped rows) to raw and typed tick fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions import jsonfields as J
from tickflow.functions.numbers import parse_measure
from tickflow.functions.times import epoch_millis_to_instant, parse_instant
from tickflow.operators.split import keep_where, settle

RECORD_IDENTITY = ["topic", "partition", "offset"]
RAW_VALUE_TEXT = ["price", "size", "bid", "ask", "rfq_volume", "volume", "time"]
TYPED_VALUE_TEXT = ["price", "ask", "bid", "volume", "size", "rfq_volume"]
RAW_FIELDS = ["pair", "trade_id", *RAW_VALUE_TEXT]
TYPED_FIELDS = ["pair", "trade_id", *TYPED_VALUE_TEXT, "time"]
MEASURE_NAMES = ["price", "size", "bid", "ask", "volume", "rfq_volume"]


def distinct_records(records: DataFrame) -> DataFrame:
    """Each record once.

    Records equal in topic, partition and offset are whole-row copies, so
    ``distinct`` keeps one of each as a hash aggregate.
    """
    return records.distinct()


def _raw_decodable() -> Column:
    ok = F.col(J.OBJ).isNotNull() & J.is_integer("trade_id")
    for name in ["pair", *RAW_VALUE_TEXT]:
        ok = ok & J.is_scalar(name)
    return ok


def decode_raw_records(records: DataFrame) -> DataFrame:
    """Raw topic records to raw tick fields, undecodable records kept visible.

    Adds ``key`` as text, ``decoded`` and the fields pair, trade_id and the
    seven texts (a JSON number as its literal), null when not decoded.
    """
    text = F.col("_text")
    staged = J.with_fields(records.withColumn("_text", F.col("value").cast("string")), text, RAW_FIELDS)
    text_names = ["pair", *RAW_VALUE_TEXT]
    staged = J.with_number_literals(staged.withColumn("decoded", _raw_decodable()), text, text_names)
    ok = F.col("decoded")
    cols = {
        "key": F.col("key").cast("string"),
        "pair": F.when(ok, J.text_of("pair")),
        "trade_id": F.when(ok, J.bigint_of("trade_id")),
    }
    for name in RAW_VALUE_TEXT:
        cols[name] = F.when(ok, J.text_of(name))
    out = J.drop_literals(J.drop_fields(staged.withColumns(cols), RAW_FIELDS), text_names)
    return settle(out.drop("_text"))


def raw_record_values(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Raw topic records checked and parsed without keeping the field texts.

    Gives ``decoded``, ``pair``, ``trade_id``, ``<measure>_value`` doubles
    and ``time_value``, the same values that parsing the texts of
    ``decode_raw_records`` gives: a JSON number converts exactly as its
    literal parses, and a time written as a number is never an ISO instant.
    Only the columns ``keep`` of the record are kept.
    """
    narrow = records.select(*keep, "value")
    staged = J.with_fields(narrow, F.col("value").cast("string"), RAW_FIELDS)
    staged = staged.withColumn("decoded", _raw_decodable())
    ok = F.col("decoded")
    cols = {
        "pair": F.when(ok, J.string_of("pair")),
        "trade_id": F.when(ok, J.bigint_of("trade_id")),
        "time_value": F.when(
            ok & (J.type_col("time") == "STRING"), parse_instant(F.variant_get(J.value_col("time"), "$", "string"))
        ),
    }
    for name in MEASURE_NAMES:
        cols[f"{name}_value"] = F.when(ok, J.double_of(name, parse_measure))
    return settle(J.drop_fields(staged.withColumns(cols), RAW_FIELDS).drop("value"))


def _typed_time() -> Column:
    t = J.type_col("time")
    v = J.value_col("time")
    return F.when(t == "STRING", parse_instant(F.variant_get(v, "$", "string"))).when(
        t.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT)$"), epoch_millis_to_instant(F.variant_get(v, "$", "bigint"))
    )


def typed_record_values(records: DataFrame) -> DataFrame:
    """Typed topic records with pair and the six measures as doubles.

    The same doubles that parsing the measure texts would give, computed
    straight from the JSON values; used where the texts are not needed.
    Tombstones and values that are not one JSON object are dropped.  Only
    partition, offset and timestamp of the record are kept.
    """
    narrow = records.select("partition", "offset", "timestamp", "value")
    staged = J.with_fields(narrow, F.col("value").cast("string"), TYPED_FIELDS)
    cols = {"pair": J.string_of("pair"), "trade_id": J.bigint_of("trade_id"), "time": _typed_time()}
    for name in TYPED_VALUE_TEXT:
        cols[name] = J.double_of(name, parse_measure)
    out = J.drop_fields(staged.withColumns(cols).withColumn("_is_obj", F.col(J.OBJ).isNotNull()), TYPED_FIELDS)
    return keep_where(out.drop("value"), F.col("_is_obj")).drop("_is_obj")


def decode_typed_records(records: DataFrame) -> DataFrame:
    """Typed topic records the way the metrics stage reads them.

    Tombstones and values that are not one JSON object are dropped.  Measures
    become text again (a number as its literal), ``time`` an instant read
    from ISO text or from epoch milliseconds.  An incoming ``id`` is ignored.
    """
    text = F.col("_text")
    staged = J.with_fields(records.withColumn("_text", F.col("value").cast("string")), text, TYPED_FIELDS)
    text_names = ["pair", *TYPED_VALUE_TEXT]
    staged = J.with_number_literals(staged, text, text_names)
    cols = {"pair": J.text_of("pair"), "trade_id": J.bigint_of("trade_id"), "time": _typed_time()}
    for name in TYPED_VALUE_TEXT:
        cols[name] = J.text_of(name)
    out = J.drop_fields(staged.withColumns(cols).withColumn("_is_obj", F.col(J.OBJ).isNotNull()), TYPED_FIELDS)
    out = J.drop_literals(out, text_names)
    return keep_where(out.drop("_text"), F.col("_is_obj")).drop("_is_obj")
