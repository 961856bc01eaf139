"""Candles, forecasts, doubtful prices and correlations from the prices of stored ticks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.segments import fit_chunk_seconds, with_previous, with_recent


def _finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))


def distinct_trades(store: DataFrame) -> DataFrame:
    """One row for each exchange trade that ticks show: pair, trade_id, time, price, size.

    A tick repeats the pair's latest trade until there is a new one; the first
    tick with a trade by time, then seq, then id stands for it.  The choice is an
    aggregate with map-side partials, so copies of one trade never meet in one task.
    """
    shown = store.filter(
        F.col("pair").isNotNull() & F.col("trade_id").isNotNull() & F.col("time").isNotNull()
        & _finite(F.col("price")) & _finite(F.col("size"))
    )
    first = F.min(F.struct("time", "seq", "id", "price", "size")).alias("first")
    return shown.groupBy("pair", "trade_id").agg(first).select("pair", "trade_id", "first.time", "first.price", "first.size")


def candles(trades: DataFrame, width: str) -> DataFrame:
    """Open, high, low and close price and the traded size of each pair and interval.

    Intervals of ``width`` (an interval text such as ``1 day``) start at whole
    multiples of it since the epoch, in UTC.
    """
    order = F.struct("time", "trade_id")
    return trades.groupBy("pair", F.window("time", width).alias("interval")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("size").alias("traded"),
    ).select("pair", F.col("interval.start").alias("start"), "trades", "open", "high", "low", "close", "traded")


#: What a move is predicted from: a constant, the pair's move before, and how far the last
#: quote's middle lay from the last price.
PREDICTORS = ["constant", "last_move", "quote_gap"]
#: Moves beyond this quantile of all moves count as moves of that size, so that wrong prices teach little.
CLIP_QUANTILE = 0.98


def price_moves(store: DataFrame) -> DataFrame:
    """Each priced tick that has an earlier one of its pair, with what was known before it.

    Adds ``last_price``, the logarithmic ``move`` from it, and the predictors that
    vary.  A predictor that cannot be computed is 0.
    """
    ticks = store.filter(F.col("pair").isNotNull() & _finite(F.col("price")) & (F.col("price") > 0))
    order = ["arrived_at", "seq", "id"]
    chunk = fit_chunk_seconds(ticks, "pair", "arrived_at")
    middle = F.when(_finite(F.col("bid")) & _finite(F.col("ask")) & (F.col("bid") > 0) & (F.col("ask") > 0),
                    F.log("bid") / 2 + F.log("ask") / 2 - F.log("price"))
    known = ticks.select(*order, "pair", "price", middle.alias("gap"))
    once = with_previous(known, "pair", "arrived_at", order, F.struct(*order), ["price", "gap"], chunk)
    once = once.filter("has_prev").drop("has_prev").withColumn("move", F.log("price") - F.log("prev_price"))
    twice = with_previous(once, "pair", "arrived_at", order, F.struct(*order), ["move"], chunk)
    return twice.select(
        "id", "pair", "arrived_at", F.col("prev_price").alias("last_price"), "price", "move",
        F.coalesce("prev_move", F.lit(0.0)).alias("last_move"), F.coalesce("prev_gap", F.lit(0.0)).alias("quote_gap"),
    )


def _clipped(name: str, limit: float) -> Column:
    return F.greatest(F.lit(-limit), F.least(F.lit(limit), F.col(name)))


def _inputs(limit: float) -> dict[str, Column]:
    return {"constant": F.lit(1.0), **{name: _clipped(name, limit) for name in PREDICTORS[1:]}}


def learn_moves(moves: DataFrame) -> dict[str, float]:
    """Weights of the predictors by least squares, and ``limit``, the greatest move that counts.

    One pass gathers the sums of products that determine the weights, so only
    a handful of numbers reach the driver however many rows there are.  Without
    rows all weights are 0, which predicts no move.
    """
    limit = moves.agg(F.percentile_approx(F.abs("move"), CLIP_QUANTILE, 10_000)).first()[0] or 0.0
    x = _inputs(limit)
    products = {f"{a}*{b}": F.sum(x[a] * x[b]) for a in PREDICTORS for b in PREDICTORS}
    products |= {f"{a}*move": F.sum(x[a] * _clipped("move", limit)) for a in PREDICTORS}
    sums = moves.agg(F.count(F.lit(1)).alias("n"), *[c.alias(name) for name, c in products.items()]).first()
    if not sums.n:
        return {**dict.fromkeys(PREDICTORS, 0.0), "limit": 0.0}
    square = np.array([[sums[f"{a}*{b}"] for b in PREDICTORS] for a in PREDICTORS])
    target = np.array([sums[f"{a}*move"] for a in PREDICTORS])
    # A small ridge on the predictors that vary keeps the weights finite when one of them is constant.
    square += np.diag([0.0, *(1e-6 * sums.n * max(limit, 1e-12) ** 2 for _ in PREDICTORS[1:])])
    weights = np.linalg.solve(square, target)
    return {**dict(zip(PREDICTORS, map(float, weights))), "limit": float(limit)}


def predict_prices(moves: DataFrame, model: dict[str, float]) -> DataFrame:
    """Add ``predicted``, the last price moved by what the model expects, at most by its limit."""
    x = _inputs(model["limit"])
    expected = sum((F.lit(model[name]) * x[name] for name in PREDICTORS), F.lit(0.0))
    expected = F.greatest(F.lit(-model["limit"]), F.least(F.lit(model["limit"]), expected))
    predicted = F.col("last_price") * F.exp(expected)
    usable = (predicted > 0) & (predicted < float("inf"))
    return moves.withColumn("predicted", F.when(usable, predicted).otherwise(F.col("last_price")))


def median_errors(predictions: DataFrame) -> DataFrame:
    """The median relative error of ``predicted`` and of ``last_price``, with the number of predictions."""
    errors = [F.median(F.abs(F.col(c) - F.col("price")) / F.col("price")).alias(f"{c}_error") for c in ("predicted", "last_price")]
    return predictions.agg(F.count(F.lit(1)).alias("predictions"), *errors)


#: Ticks before a price that tell how its pair moves, and how many of the last ones it is compared with.
KNOWN_TICKS, COMPARED_TICKS = 20, 3
#: A price may differ from earlier ones by so many times the upper quartile of the pair's recent moves,
#: but always by the first share of ``TOLERANCE`` and never by more than the second.
MOVE_FACTOR, TOLERANCE = 5.0, (0.07, 0.10)


def _apart(a: Column, b: Column) -> Column:
    """How far two prices lie apart, as a share of the lesser one."""
    return F.greatest(a / b, b / a) - 1


def judge_prices(ticks: DataFrame) -> DataFrame:
    """Add ``tolerance`` and ``suspect`` to each tick with a pair and a finite price above 0; others are left out.

    A price is suspect when it lies further than the tolerance from each of
    the last three ticks before it, so one wrong price does not discredit the
    next.  The tolerance follows the moves among the pair's last 20 ticks.
    Without that many the tolerance is null and the price is not suspect.
    Only earlier ticks count, so later ones never change a verdict.  A tick
    stored twice is not compared with its copy.
    """
    priced = ticks.filter(F.col("pair").isNotNull() & _finite(F.col("price")) & (F.col("price") > 0))
    order = ["arrived_at", "seq", "id"]
    known = with_recent(
        priced, "pair", "arrived_at", order, F.struct("arrived_at", "seq", "price"), KNOWN_TICKS,
        fit_chunk_seconds(priced, "pair", "arrived_at"),
    )
    moves = F.zip_with(
        F.slice("recent", 1, KNOWN_TICKS - 1), F.slice("recent", 2, KNOWN_TICKS - 1), lambda a, b: _apart(a.price, b.price)
    )
    usual = F.element_at(F.array_sort(moves), KNOWN_TICKS * 3 // 4)
    tolerance = F.greatest(F.lit(TOLERANCE[0]), F.least(F.lit(TOLERANCE[1]), usual * MOVE_FACTOR))
    others = F.filter(F.array_distinct("recent"), lambda x: (x.arrived_at != F.col("arrived_at")) | (x.seq != F.col("seq")))
    compared = F.slice(F.reverse(others), 1, COMPARED_TICKS)
    return (
        known.withColumn("tolerance", F.when(F.size("recent") == KNOWN_TICKS, tolerance))
        .withColumn("compared", compared)
        .withColumn(
            "suspect",
            F.col("tolerance").isNotNull()
            & (F.size("compared") > 0)
            & F.forall("compared", lambda x: _apart(x.price, F.col("price")) > F.col("tolerance")),
        )
        .drop("recent", "compared")
    )


def usual_moves(judged: DataFrame) -> DataFrame:
    """What is known of each pair after its last tick: ``ticks``, ``tolerance`` and the last price that was not suspect."""
    order = F.struct("arrived_at", "seq", "id")
    return judged.groupBy("pair").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.max_by("tolerance", order).alias("tolerance"),
        F.max_by("price", F.when(~F.col("suspect"), order)).alias("last_price"),
    )


def verdict_shares(judged: DataFrame) -> DataFrame:
    """Shares of the ticks known to be ``faulty`` that are suspect, and of the others, among those with a tolerance."""
    suspect = F.col("suspect").cast("double")
    return judged.filter("tolerance is not null").agg(
        F.count(F.lit(1)).alias("judged"),
        F.avg(F.when(F.col("faulty"), suspect)).alias("faults_found"),
        F.avg(F.when(~F.col("faulty"), suspect)).alias("false_alarms"),
    )


#: Logarithmic moves that differ by less are equal but for rounding.
EQUAL_MOVES = 1e-12


def moves_by_mark(store: DataFrame, step_seconds: int) -> DataFrame:
    """Each pair's logarithmic price move at every mark: ``pair``, ``mark``, ``move``.

    Marks are the multiples of the step since the epoch, by number, up to the
    latest tick.  A price holds until the next one; a pair's first mark has no move.
    """
    ticks = store.filter(F.col("pair").isNotNull() & _finite(F.col("price")) & (F.col("price") > 0))
    step, micros = F.lit(step_seconds * 1_000_000), F.unix_micros("arrived_at")
    latest = ticks.agg(F.max(micros)).first()[0] or 0
    last = latest // (step_seconds * 1_000_000)
    at_marks = (
        ticks.groupBy("pair", ((micros + F.pmod(-micros, step)) / step).cast("bigint").alias("first"))
        .agg(F.max_by("price", F.struct("arrived_at", "seq", "id")).alias("price"))
        .filter(F.col("first") <= last)
    )
    in_time = Window.partitionBy("pair").orderBy("first")
    held = at_marks.select(
        "pair",
        "first",
        (F.log("price") - F.log(F.lag("price").over(in_time))).alias("step_move"),
        F.lead("first", 1, last + 1).over(in_time).alias("next"),
    )
    marks = held.withColumn("mark", F.explode(F.sequence("first", F.col("next") - 1)))
    move = F.when(F.col("mark") == F.col("first"), F.col("step_move")).otherwise(0.0)
    return marks.select("pair", "mark", move.alias("move")).filter("move is not null")


def correlations(moves: DataFrame) -> DataFrame:
    """Pearson correlation of the moves of every two pairs over the marks where both have one, if there are two or more.

    Marks meet by an ordinary join, and its rows are folded into one for each
    two pairs before they are shuffled.  Null when one of the two always moves alike.
    """
    # A fixed number of partitions, since few moves make many rows of the join.
    dealt = moves.repartition(moves.sparkSession.sparkContext.defaultParallelism, "mark")
    a, b = (dealt.select(F.col("pair").alias(f"pair_{x}"), "mark", F.col("move").alias(x)) for x in "ab")
    pearson = F.covar_pop("a", "b") / (F.stddev_pop("a") * F.stddev_pop("b"))
    varies = F.least(F.max("a") - F.min("a"), F.max("b") - F.min("b")) > EQUAL_MOVES
    return (
        a.join(b, "mark")
        .filter("pair_a < pair_b")
        .groupBy("pair_a", "pair_b")
        .agg(F.count(F.lit(1)).alias("moves"), F.when(varies, pearson).alias("correlation"))
        .filter("moves >= 2")
    )
