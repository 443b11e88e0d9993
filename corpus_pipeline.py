"""From raw documents to training tokens, in five stages.

Each stage is a function of (session, documents, folder of tables) over all
rows that the stage before kept. Its result is written and read back, so a
stage runs once and a lost executor never repeats an earlier one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmetrics.llm.bpe import encode_texts
from roadmetrics.llm.decontaminate import contamination
from roadmetrics.llm.jaccard_join import linked_documents
from roadmetrics.llm.pii import find_spans, mask_spans
from roadmetrics.llm.queries import table, vocabulary_file
from roadmetrics.llm.tables import stored
from roadmetrics.llm.toxicity import fit, score_toxicity


def _carried(docs: DataFrame, *more: Column) -> DataFrame:
    """doc_id and text for an operator, with the whole row as ``document``, which no added column can change."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"), *more)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are less likely toxic than not.

    Null and empty texts score as examples without telling words do. Without labels, all stay.
    """
    model = fit(docs, table(spark, folder, "labels"))
    return score_toxicity(_carried(docs), model).where("score < 0.5").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first row of each group of near copies by doc_id, and all without words.

    Every row counts by itself, as doc_id may repeat or be null; rows without one come last.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "rows")
    linked = linked_documents(rows.select(F.col("row").alias("doc_id"), "document.text")).select(F.col("doc_id").alias("row"), "component_id")
    placed = rows.select("row", "document.doc_id").join(linked, "row")
    first = placed.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents of which benchmark passages are less than a twentieth; null and empty texts stay."""
    found = contamination(_carried(docs), table(spark, folder, "benchmark"))
    return found.where("n_hit = 0 or 20 * n_hit < n_words").select("document.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of personal data in its place; n_chars follows the new text. Null texts stay null."""
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.size("spans") > 0, F.length("text").cast("bigint")).otherwise(F.col("document.n_chars"))
    return mask_spans(find_spans(_carried(docs))).select(*(new.get(name, F.col("document")[name]).alias(name) for name in docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, in its place, and their number. These names replace earlier columns; null texts have no ids."""
    return encode_texts(docs, vocabulary_file()).drop("text").withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
