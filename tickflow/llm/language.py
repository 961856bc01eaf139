"""Language identification with a string kernel.

The kernel of two texts counts the byte n-grams of one to three bytes that
occur in both, however often, scaled by how many each text has.  A text is
described by its kernel values against a few landmark texts (the Nyström
method), and one ridge regression for each language is fitted on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tickflow.llm.textarrays import small_batches, utf8_arrays

#: Hashed n-gram features, a power of two.
FEATURE_BITS = 14
LONGEST_GRAM = 3
#: At most so many different texts of each language are learnt from, and so many of them are landmarks.
LEARN_TEXTS, LANDMARKS = 300, 32
RIDGE = 1e-3
#: Prediction for texts that are null or hold no letter.
UNDETERMINED = "und"

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[ord("A") : ord("Z") + 1] += 32


def gram_presence(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row for each text with its hashed n-grams marked, scaled to length one."""
    n = len(starts) - 1
    present = np.zeros((n, 1 << FEATURE_BITS), np.float32)
    flat = present.reshape(-1)
    row = np.repeat(np.arange(n, dtype=np.int64) << FEATURE_BITS, np.diff(starts))
    text = _LOWER[data]
    gram = np.zeros(len(text), np.uint32)
    for length in range(1, LONGEST_GRAM + 1):
        if len(text) < length:
            break
        gram = (gram[: len(text) - length + 1] << np.uint32(8)) | text[length - 1 :]
        cell = ((gram + np.uint32(length << 24)) * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)
        own = row[: len(gram)] == row[length - 1 :]
        flat[(row[: len(gram)] + cell)[own]] = 1
    return present / np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, present: np.ndarray) -> np.ndarray:
        """A probability for each language, from one product with the landmarks and one with the weights."""
        value = 8 * ((present @ self.landmarks.T) @ self.weights)
        value = np.exp(value - value.max(1, keepdims=True))
        return value / value.sum(1, keepdims=True)


def learn_languages(labelled: DataFrame) -> LanguageModel | None:
    """Fit the model on rows with ``text`` and ``lang``; rows with a null in either are left out.

    It learns from ``LEARN_TEXTS`` different texts of each language, or all if
    there are fewer, chosen by a hash of the text; copies count once.  Without
    labelled rows there is no model.
    """
    rows = labelled.filter("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("hash"))
    different = rows.select("lang", "hash").distinct()
    counts = {r["lang"]: r["n"] for r in different.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return None
    # Twice the share that is needed, so that the window sorts few texts and still finds enough.
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 2 * LEARN_TEXTS / n))))
    some = rows.filter(F.pmod("hash", F.lit(1 << 40)) < share[F.col("lang")] * (1 << 40))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    once = some.groupBy("lang", "hash").agg(F.min("text").alias("text")).withColumn("nth", nth)
    sample = once.filter(F.col("nth") <= LEARN_TEXTS).select("text", "lang", "hash").toPandas().sort_values(["lang", "hash"])
    languages = sorted(sample["lang"].unique())
    present = gram_presence(*utf8_arrays(pa.array(sample["text"], pa.string())))
    marks = sample.reset_index(drop=True).groupby("lang").head(LANDMARKS).index.to_numpy()
    landmarks = present[marks]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    kept = values > 1e-6 * values.max(initial=1e-6)
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    features = (present @ landmarks.T) @ whiten
    target = np.where(sample["lang"].to_numpy()[:, None] == np.array(languages), 1.0, -1.0)
    ridge = features.T @ features + RIDGE * len(features) * np.eye(features.shape[1])
    weights = whiten @ np.linalg.solve(ridge, features.T @ target)
    return LanguageModel(languages, landmarks, weights.astype(np.float32))


def has_letters(text: Column) -> Column:
    """True when the text holds a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0, as is
    every text when there is no model.  Columns of those names are replaced;
    all others stay.
    """
    docs = docs.drop("lang_pred", "score")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of a fixed size

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(shared.value.languages)
        for batch in small_batches(batches):
            data, starts = utf8_arrays(batch["text"])
            best = []
            for low in range(0, len(batch), 512):
                high = min(low + 512, len(batch))
                part = gram_presence(data[starts[low] : starts[high]], starts[low : high + 1] - starts[low])
                scores = shared.value.scores(part)
                best.append((names[scores.argmax(1)], scores.max(1)))
            found = [np.concatenate(x) for x in zip(*best)]
            columns = [*batch.columns, pa.array(found[0], pa.string()), pa.array(found[1], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    lettered = has_letters(F.col("text"))
    return docs.mapInArrow(predict, schema).withColumns(
        {
            "lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNDETERMINED),
            "score": F.when(lettered, F.col("score")).otherwise(0.0),
        }
    )


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that is kept from learning, to measure accuracy on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predicted_languages(spark, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the labels of three quarters of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn_languages(docs.filter(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()))
    texts = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return identify_languages(texts, model).drop("text")
