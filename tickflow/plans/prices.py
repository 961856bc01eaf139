"""Jobs on the prices of the stored tick table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.times import instant
from tickflow.operators import prices as P
from tickflow.plans.table import store
from tickflow.session import materialize, new_output_path


def trade_candles(spark: SparkSession, tables_dir: str, width: str = "1 day") -> DataFrame:
    """Price candles with traded size per pair and interval, each exchange trade counted once."""
    return P.candles(P.distinct_trades(store(spark, tables_dir)), width)


def forecast_next_price(
    spark: SparkSession, tables_dir: str, cut: str = "2024-06-17T00:00:00Z", out_dir: str | None = None
) -> DataFrame:
    """Predict each price that arrived from ``cut`` on from the ticks before it.

    The model is learned from ticks that arrived before ``cut``.  It is written to ``model``
    under ``out_dir``, the median errors of its predictions and of the last price to ``errors``.
    """
    base = out_dir or new_output_path(spark, "forecast_next_price")
    moves = materialize(P.price_moves(store(spark, tables_dir)))
    model = P.learn_moves(moves.filter(F.col("arrived_at") < instant(cut)))
    spark.createDataFrame(list(model.items()), "name string, value double").write.parquet(f"{base}/model")
    predictions = P.predict_prices(moves.filter(F.col("arrived_at") >= instant(cut)), model)
    P.median_errors(predictions).write.parquet(f"{base}/errors")
    return predictions.select("id", "pair", "arrived_at", "last_price", "price", "predicted")


def flag_bad_prices(ticks: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Judge each price by how its pair moved before, so that wrong ones can be kept from the gauges.

    Under ``out_dir``, ``model`` gets what was learned of each pair and ``suspects`` the suspect
    ticks.  Where it is known which ticks are ``faulty``, ``shares`` tells how many of them
    were found and how many others were suspected.
    """
    base = out_dir or new_output_path(ticks.sparkSession, "flag_bad_prices")
    judged = materialize(P.judge_prices(ticks))
    P.usual_moves(judged).write.parquet(f"{base}/model")
    judged.filter("suspect").write.parquet(f"{base}/suspects")
    if "faulty" in judged.columns:
        P.verdict_shares(judged).write.parquet(f"{base}/shares")
    return judged


def correlated_pairs(spark: SparkSession, tables_dir: str, step_seconds: int = 3600) -> DataFrame:
    """How closely the prices of every two pairs move together, from one mark in time to the next."""
    return P.correlations(materialize(P.moves_by_mark(store(spark, tables_dir), step_seconds)))
