"""From landed poll responses to raw ticks: watchlist, audit, quarantine, decoding.

Each watched poll response gets exactly one outcome:

* ``failed`` - no answer, a status outside 200-299, or a body that is not one
  JSON object with scalar tick fields;
* ``empty`` - a successful poll whose body is null, blank or ``null``;
* ``sent`` - everything else; its fields become a raw tick stamped with the
  polled pair, whatever pair the body names.

Responses landed more than once share ``seq`` and count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions import jsonfields as J
from tickflow.functions.watchlist import watchlist_items
from tickflow.operators.joins import broadcast_if_small
from tickflow.operators.split import keep_where, settle
from tickflow.schemas import RAW_TICK_TEXT
from tickflow.session import materialize

BODY_PAIR = "pair"
TRADE_ID = "trade_id"


def expand_watchlist(settings: DataFrame) -> DataFrame:
    """One row per item of each watchlist: setting_id, profile, pos, pair."""
    return settings.select(
        "setting_id",
        "profile",
        F.posexplode(watchlist_items(F.col("pairs_csv"))).alias("pos", "pair"),
    ).select("setting_id", "profile", F.col("pos").cast("int").alias("pos"), "pair")


def chosen_watchlist(settings: DataFrame, setting_id: int) -> DataFrame:
    """Distinct non-empty pair names of one watchlist.

    It comes from the text of a single settings row, so it is small; joins
    still broadcast it only after checking its size.
    """
    items = expand_watchlist(settings.filter(F.col("setting_id") == F.lit(setting_id)))
    return items.filter(F.col("pair") != "").select("pair").distinct()


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Each landed response once.

    Rows equal in ``seq`` are whole-row copies, so a plain ``distinct`` over
    all columns keeps one of each; unlike ``dropDuplicates(["seq"])`` it
    plans as a hash aggregate with no string buffers.
    """
    return responses.distinct()


def watched_responses(responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Responses whose requested pair is exactly a watchlist item, each once.

    A broadcast semi join (after a size check of the watchlist) keeps the
    large side where it is; copies are then removed with one shuffle over
    the already filtered rows.
    """
    small = broadcast_if_small(watchlist)
    kept = responses.join(small, responses["requested_pair"] == small["pair"], "left_semi")
    return distinct_responses(kept)


def unwatched(responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Responses the watchlist does not admit, null requested pairs included."""
    small = broadcast_if_small(watchlist)
    return responses.join(small, responses["requested_pair"] == small["pair"], "left_anti")


def _status_ok(status: Column) -> Column:
    return status.isNotNull() & status.between(200, 299)


def with_decoded_body(responses: DataFrame) -> DataFrame:
    """Add ``decodable`` and the raw tick fields decoded from ``body``.

    ``body_pair`` is the body's own pair text (null for a value of another
    kind, which makes no body undecodable), ``trade_id`` a BIGINT (integer
    text accepted), and the seven text fields keep a JSON number's literal.
    """
    names = [BODY_PAIR, TRADE_ID, *RAW_TICK_TEXT]
    staged = J.with_fields(responses, F.col("body"), names)
    ok = F.col(J.OBJ).isNotNull() & J.is_integer(TRADE_ID)
    for name in RAW_TICK_TEXT:
        ok = ok & J.is_scalar(name)
    text_names = [BODY_PAIR, *RAW_TICK_TEXT]
    staged = J.with_number_literals(staged.withColumn("decodable", ok), F.col("body"), text_names)
    d = F.col("decodable")
    cols = {
        "body_pair": F.when(d, J.text_of(BODY_PAIR)),
        "trade_id": F.when(d, J.bigint_of(TRADE_ID)),
    }
    for name in RAW_TICK_TEXT:
        cols[name] = F.when(d, J.text_of(name))
    return J.drop_literals(J.drop_fields(staged.withColumns(cols), names), text_names)


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` (sent, empty, failed), ``cause`` and the decoded fields."""
    decoded = with_decoded_body(responses)
    ok = _status_ok(F.col("status"))
    outcome = (
        F.when(~ok, F.lit("failed"))
        .when(J.is_json_null_text(F.col("body")), F.lit("empty"))
        .when(F.col("decodable"), F.lit("sent"))
        .otherwise(F.lit("failed"))
    )
    cause = F.when(~ok, F.lit("status")).otherwise(F.lit("body"))
    classified = decoded.withColumn("outcome", outcome).withColumn(
        "cause", F.when(F.col("outcome") == "failed", cause)
    )
    return settle(classified)


def audit(classified: DataFrame) -> DataFrame:
    """One audit row per watched response: seq, arrived_at, pair, outcome."""
    return classified.select("seq", "arrived_at", F.col("requested_pair").alias("pair"), "outcome")


def quarantine(classified: DataFrame) -> DataFrame:
    """Failed responses, unchanged, with their cause."""
    return keep_where(classified, F.col("outcome") == "failed").select(
        "seq", "arrived_at", "requested_pair", "status", "body", "cause"
    )


RAW_TICK_COLUMNS = ["seq", "pair", "trade_id", *["price", "size", "bid", "ask", "rfq_volume", "volume", "time"]]


def published_ticks(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw ticks of sent responses, stamped with the polled pair."""
    return keep_where(classified, F.col("outcome") == "sent").select(
        "seq",
        F.col("requested_pair").alias("pair"),
        "trade_id",
        "price",
        "size",
        "bid",
        "ask",
        "rfq_volume",
        "volume",
        "time",
        *keep,
    )


def decode_responses(responses: DataFrame) -> DataFrame:
    """Every successful, decodable response, watched or not, as raw tick fields."""
    decoded = with_decoded_body(distinct_responses(responses))
    return keep_where(decoded, _status_ok(F.col("status")) & F.col("decodable")).select(
        "seq",
        "arrived_at",
        F.col("requested_pair").alias("pair"),
        "body_pair",
        "trade_id",
        "price",
        "size",
        "bid",
        "ask",
        "rfq_volume",
        "volume",
        "time",
    )


def field_types(responses: DataFrame) -> DataFrame:
    """Each field that successful responses carry, per JSON type, with how many carry it, since when and until when.

    ``field`` joins the names on the way to a value by ``/``, with ``~0`` for a name's own ``~`` and
    ``~1`` for its ``/``.  Objects are entered at any depth, arrays are not.  Only the objects inside
    objects are written between levels, and the counts fold before they are shuffled.
    """
    successful = distinct_responses(responses.filter(_status_ok(F.col("status"))))
    parsed = J.with_fields(successful.select("arrived_at", "body"), F.col("body"), [])
    inside = parsed.select("arrived_at", F.lit(None).cast("string").alias("path"), F.col(J.OBJ).alias("object"))
    inside, levels = keep_where(inside, F.col("object").isNotNull()), []
    while not levels or not inside.isEmpty():
        fields = inside.select("arrived_at", "path", F.explode(F.variant_get("object", "$", "map<string,variant>")))
        name = F.replace(F.replace("key", F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))
        path = F.when(F.col("path").isNull(), name).otherwise(F.concat("path", F.lit("/"), name))
        typed = settle(fields.select("arrived_at", path.alias("path"), F.col("value").alias("object"), J.kind_of(F.col("value")).alias("type")))
        levels.append(typed.groupBy("path", "type").agg(
            F.count(F.lit(1)).alias("responses"), F.min("arrived_at").alias("first_at"), F.max("arrived_at").alias("last_at")
        ))
        inside = materialize(typed.filter(F.col("type") == "object").drop("type"))
    used = F.col("path").isin(BODY_PAIR, TRADE_ID, *RAW_TICK_TEXT)
    return reduce(DataFrame.unionByName, levels).select(
        F.col("path").alias("field"), "type", used.alias("used"), "responses", "first_at", "last_at"
    )


def duplicate_landings(responses: DataFrame) -> DataFrame:
    """Each ``seq`` landed more than once, with its number of copies."""
    # Copies agree in every column, so grouping by (seq, requested_pair) is
    # grouping by seq, and keeps the aggregate hash-based.
    return (
        responses.groupBy("seq", "requested_pair")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def unwatched_summary(responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per requested pair the watchlist does not admit: responses and arrival range.

    Copies are collapsed by a first aggregation on (requested_pair, seq), which
    pre-aggregates map side, before the per-pair counts.
    """
    per_seq = unwatched(responses, watchlist).groupBy("requested_pair", "seq").agg(
        F.min("arrived_at").alias("arrived_at")
    )
    return per_seq.groupBy("requested_pair").agg(
        F.count(F.lit(1)).alias("responses"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )


def body_pair_mismatches(classified: DataFrame) -> DataFrame:
    """Published ticks whose body named another pair than the polled one."""
    sent = keep_where(classified, F.col("outcome") == "sent")
    return sent.filter(
        F.col("body_pair").isNotNull() & ~F.col("body_pair").eqNullSafe(F.col("requested_pair"))
    ).select("seq", F.col("requested_pair").alias("pair"), "body_pair")


def outcome_summary(audit_rows: DataFrame) -> DataFrame:
    """Sent, empty and failed polls per pair and UTC day."""
    outcome = F.col("outcome")
    return audit_rows.groupBy("pair", F.to_date("arrived_at").alias("day")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(outcome == "sent", 1)).alias("sent"),
        F.count(F.when(outcome == "empty", 1)).alias("empty"),
        F.count(F.when(outcome == "failed", 1)).alias("failed"),
    )
