"""Corpus jobs over a folder of tables, each a function of (session, folder).

Each job applies one operator to its whole table and returns a digest of the
operator's output that is small enough to compare: counts and hashes instead of
texts and token lists.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmetrics.llm.alignment import align_tokens
from roadmetrics.llm.bpe import decode_ids, encode_texts
from roadmetrics.llm.decontaminate import contamination
from roadmetrics.llm.filter_audit import audit_orders, failures
from roadmetrics.llm.jaccard_join import linked_documents
from roadmetrics.llm.paragraph_dedup import repeated_passages
from roadmetrics.llm.pii import find_spans
from roadmetrics.llm.secrets import find_secrets
from roadmetrics.llm.token_files import read_token_files, write_token_files
from roadmetrics.llm.topk import top_k
from roadmetrics.llm.toxicity import fit, score_toxicity
from roadmetrics.session import run_dir

HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"
"""Documents whose labels no model may learn from."""


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A file in a folder of tokenizers: by default the byte-level BPE file in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; labels of held-out documents are not used."""
    docs = table(spark, folder, "documents")
    model = fit(docs, table(spark, folder, "labels").where(f"not ({HELD_OUT})"))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and link component of every document."""
    return linked_documents(table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and whether that is a twentieth or more."""
    found = contamination(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        F.expr("n_hit > 0 and 20 * n_hit >= n_words").alias("contaminated"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_spans(table(spark, folder, "documents").select("doc_id", "text"))
    places = lambda spans: f"array_join(transform({spans}, x -> concat(x.kind, ':', x.start, ':', x.end)), ',')"
    base = ("email", "ip", "card", "phone")
    counts = [F.expr(f"cast(size(filter(spans, x -> x.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in base]
    return found.select(
        "doc_id", *counts, F.expr(f"sha2({places(f'filter(spans, x -> x.kind in {base})')}, 256)").alias("base_sha256"),
        F.expr(places("spans")).alias("spans"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with hashes of its ids and of the text decoded from them."""
    path = vocabulary_file()
    encoded = encode_texts(table(spark, folder, "documents").select("doc_id", "text"), path)
    return decode_ids(encoded, path).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors of highest inner product for every twentieth one, in steps of 1/64."""
    usable = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    vectors = table(spark, folder, "embeddings").where(usable).selectExpr("vec_id", "transform(embedding, x -> floor(64 * double(x))) as vector")
    return top_k(vectors.where("vec_id % 20 = 0"), vectors, 20)


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of all documents that repeat an earlier one."""
    return repeated_passages(table(spark, folder, "documents"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in token files written for the folder."""
    path = run_dir(spark, "corpus/token_files")
    write_token_files(table(spark, folder, "documents"), vocabulary_file(), path)
    return read_token_files(spark, path, packed=True).select(
        "doc_id", "start", F.expr("cast(octet_length(token_ids) / 4 as bigint)").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return align_tokens(table(spark, folder, "documents"), vocabulary_file(), vocabulary_file(name="piece_bpe_32k.model")).drop("groups")


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order."""
    return audit_orders(failures(table(spark, folder, "documents"), table(spark, folder, "labels"), "source"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of credentials in every document. A document stands for a repository, its source for the owner."""
    found = find_secrets(table(spark, folder, "documents"), "doc_id", "source")
    places = lambda spans: f"array_join(transform({spans}, x -> concat(x.kind, ':', x.start, ':', x.end)), ',')"
    base = ("assign", "access", "hex")
    counts = [F.expr(f"cast(size(filter(spans, x -> x.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in base]
    return found.select(
        "doc_id", *counts, F.expr(f"sha2({places(f'filter(spans, x -> x.kind in {base})')}, 256)").alias("base_sha256"),
        F.expr(places("spans")).alias("spans"), F.expr("cast(size(filter(spans, x -> x.live)) as bigint)").alias("n_live"))
