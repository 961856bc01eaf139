"""Gauges: the seven labelled metrics of each pair, and their exposition text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

APPLICATION = "visualization-service"

# Metric name, state column and description of the seven gauges exposed per pair.
GAUGES = [
    ("crypto_price", "price", "Current price"),
    ("crypto_ask", "ask", "Current ask price"),
    ("crypto_bid", "bid", "Current bid price"),
    ("crypto_volume", "volume", "Trading volume"),
    ("crypto_spread", "spread", "Bid-ask spread"),
    ("crypto_size", "size", "Trade size"),
    ("crypto_rfq_volume", "rfq_volume", "RFQ volume"),
]


def _description(metric: Column) -> Column:
    lookup = F.create_map(*[F.lit(x) for name, _, text in GAUGES for x in (name, text)])
    return lookup[metric]


def unpivot_gauges(state: DataFrame, ids: list[str]) -> DataFrame:
    """Seven rows per state row: ids plus metric and value."""
    renamed = state.select(*ids, *[F.col(col).alias(name) for name, col, _ in GAUGES])
    return renamed.unpivot(ids, [name for name, _, _ in GAUGES], "metric", "value")


def pair_gauges(state: DataFrame) -> DataFrame:
    """metric, pair, application, description, value for every pair with state."""
    return unpivot_gauges(state, ["pair"]).select(
        "metric",
        "pair",
        F.lit(APPLICATION).alias("application"),
        _description(F.col("metric")).alias("description"),
        "value",
    )


def gauge_samples(marks: DataFrame) -> DataFrame:
    """Per-mark state rows to sample_time, metric, pair, application, value."""
    return unpivot_gauges(marks, ["sample_time", "pair"]).select(
        "sample_time", "metric", "pair", F.lit(APPLICATION).alias("application"), "value"
    )


def daily_rollup(spans: DataFrame, period_seconds: int) -> DataFrame:
    """Samples of each gauge and UTC day in one row: their number, low, high, mean and last value.

    ``spans`` are stretches of marks with one state, as ``state_spans`` gives them.
    A stretch is split at midnight and counts once for each of its marks, so the
    samples themselves are never made.  NaN counts as a sample and as the last
    value, but not for the others.  A day must be a whole number of periods.
    """
    marks = 86_400 // period_seconds
    day_of = lambda mark: F.floor(mark / F.lit(marks)).cast("bigint")
    days = spans.withColumn("_day", F.explode(F.sequence(day_of(F.col("first_mark")), day_of(F.col("last_mark")))))
    first = F.greatest("first_mark", F.col("_day") * marks)
    last = F.least("last_mark", F.col("_day") * marks + marks - 1)
    weighted = days.withColumns({"_last": last, "_marks": last - first + 1})
    value, real = F.col("value"), ~F.isnan("value")
    # A power of two as the unit keeps the products exact and the sum of large values finite.
    weight = F.col("_marks") / F.lit(4096.0)
    rolled = unpivot_gauges(weighted, ["pair", "_day", "_last", "_marks"]).groupBy("metric", "pair", "_day").agg(
        F.sum("_marks").alias("samples"),
        F.min(F.when(real, value)).alias("low"),
        F.max(F.when(real, value)).alias("high"),
        (F.sum(F.when(real, value * weight)) / F.sum(F.when(real, weight))).alias("mean"),
        F.max_by("value", "_last").alias("last"),
    )
    day = F.date_from_unix_date(F.col("_day").cast("int")).alias("day")
    return rolled.select("metric", "pair", day, "samples", "low", "high", "mean", "last")


def wide_spread_runs(spans: DataFrame, period_seconds: int, limit: float, hold_seconds: int) -> DataFrame:
    """Times over which a pair's spread stayed above ``limit`` times its price for at least ``hold_seconds``.

    ``spans`` are stretches of marks with one state, as ``state_spans`` gives them.
    Stretches that follow each other without a gap are one run; its alert fires at the first
    mark that is ``hold_seconds`` after the run's first, and clears at the first mark after the run.
    NaN is never wide.  A pair has at most one stretch for each mark, so its
    window is bounded by the length of the history, however many ticks it has.
    """
    price, spread = F.col("price"), F.col("spread")
    wide = ~F.isnan(price) & ~F.isnan(spread) & (price > 0) & (spread > F.lit(limit) * price)
    in_order = Window.partitionBy("pair").orderBy("first_mark")
    gap = F.col("first_mark") != F.lag("last_mark").over(in_order) + 1
    # A pair's last stretch has no stretch after it, so a run that it ends has not cleared.
    followed = F.lead("first_mark").over(in_order)
    known = spans.select("pair", "first_mark", "last_mark", wide.alias("wide"), F.try_divide(spread, price).alias("ratio"), followed.alias("next"))
    numbered = known.filter("wide").withColumn("run", F.sum(F.coalesce(gap, F.lit(True)).cast("int")).over(in_order))
    runs = numbered.groupBy("pair", "run").agg(
        F.min("first_mark").alias("first"),
        F.max("last_mark").alias("last"),
        F.max_by(F.struct("next"), "first_mark")["next"].alias("cleared"),
        F.max("ratio").alias("peak"),
    )
    marks = -(-hold_seconds // period_seconds)
    time_of = lambda mark: F.timestamp_seconds(mark * period_seconds)
    return runs.filter(F.col("last") - F.col("first") >= marks).select(
        "pair",
        time_of(F.col("first")).alias("wide_from"),
        time_of(F.col("first") + marks).alias("fired_at"),
        time_of(F.col("cleared")).alias("cleared_at"),
        "peak",
    )


def _label_value(text: Column) -> Column:
    escaped = F.regexp_replace(text, r"\\", r"\\\\")
    escaped = F.regexp_replace(escaped, '"', '\\\\"')
    return F.regexp_replace(escaped, "\n", r"\\n")


def _sample_value(value: Column) -> Column:
    return (
        F.when(F.isnan(value), F.lit("NaN"))
        .when(value == float("inf"), F.lit("+Inf"))
        .when(value == float("-inf"), F.lit("-Inf"))
        .otherwise(value.cast("string"))
    )


def exposition_lines(gauges: DataFrame) -> DataFrame:
    """Text lines of the metrics exposition format.

    Columns metric, kind (help, type, sample), pair, value, line and
    ``line_order``, which sorts help and type lines before their samples.
    """
    metrics = gauges.select("metric", "description").distinct()
    help_lines = metrics.select(
        "metric",
        F.lit("help").alias("kind"),
        F.lit(None).cast("string").alias("pair"),
        F.lit(None).cast("double").alias("value"),
        F.concat_ws(" ", F.lit("# HELP"), "metric", "description").alias("line"),
        F.lit(0).alias("line_order"),
    )
    type_lines = metrics.select(
        "metric",
        F.lit("type").alias("kind"),
        F.lit(None).cast("string").alias("pair"),
        F.lit(None).cast("double").alias("value"),
        F.concat_ws(" ", F.lit("# TYPE"), "metric", F.lit("gauge")).alias("line"),
        F.lit(1).alias("line_order"),
    )
    samples = gauges.select(
        "metric",
        F.lit("sample").alias("kind"),
        "pair",
        "value",
        F.concat(
            F.col("metric"),
            F.lit('{application="'),
            _label_value(F.col("application")),
            F.lit('",pair="'),
            _label_value(F.col("pair")),
            F.lit('"} '),
            _sample_value(F.col("value")),
        ).alias("line"),
        F.lit(2).alias("line_order"),
    )
    return help_lines.unionByName(type_lines).unionByName(samples)
