"""From raw documents to packed training sequences, stage by stage.

Each stage reads the documents that the one before it left, and all but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.jaccardjoin import jaccard_classes
from tickflow.llm.language import UNDETERMINED, has_letters, identify_languages, learn_languages
from tickflow.llm.packing import packed_positions
from tickflow.llm.personaldata import learn_from, mask_personal_data
from tickflow.llm.repeats import remove_repeats
from tickflow.operators.joins import broadcast_if_small
from tickflow.session import new_output_path


def drop_undetermined(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that are written in a language; null texts and texts without letters go.

    Without any label to learn languages from, every text with a letter stays.
    """
    model = learn_languages(docs)
    if model is None:
        return docs.filter(has_letters(F.col("text")))
    found = identify_languages(docs, model)
    return found.filter(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)


def with_row_ids(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Add ``row_id``, which tells all rows apart and follows the order of ``doc_id``.

    It is ``doc_id`` itself where that is present and unique throughout.
    Otherwise the rows are numbered in a written table: those that share an
    id as they come, and those without an id last.
    """
    unclear = docs.groupBy("doc_id").count().filter("doc_id is null or count > 1")
    if unclear.isEmpty():
        return docs.withColumn("row_id", F.col("doc_id"))
    path = new_output_path(spark, "corpus-row-ids")
    place = F.monotonically_increasing_id()
    ordered = docs.withColumn("row_id", place).orderBy(F.asc_nulls_last("doc_id"), "row_id")
    ordered.withColumn("row_id", place).write.parquet(path)
    return spark.read.parquet(path)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near copies: the one with the least id, or the first of those without."""
    rows = with_row_ids(spark, docs)
    classes = jaccard_classes(rows.select(F.col("row_id").alias("doc_id"), "text"))
    dropped = classes.filter("doc_id <> component_id").select(F.col("doc_id").alias("row_id"))
    return rows.join(broadcast_if_small(dropped), "row_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents of which nothing is left go."""
    rows = with_row_ids(spark, docs).withColumnsRenamed({"doc_id": "given_id", "row_id": "doc_id"})
    found = remove_repeats(rows, whole_characters=True).filter("octet_length(kept) > 0 or n_bytes = 0")
    text = F.decode("kept", "UTF-8")
    columns = {"doc_id": F.col("given_id"), "text": text, "n_chars": F.char_length(text).cast("bigint")}
    return found.withColumns(columns).select(*docs.columns)


def mask_private_spans(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    found = mask_personal_data(docs, learn_from(docs))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and place their pieces in sequences of one length."""
    return packed_positions(docs)


STAGES = [
    ("language", drop_undetermined),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_private_spans),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result but the last is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = new_output_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, tables_dir)
