"""Training-data jobs: one function per job, from a tables folder to a result.

Each function reads whole tables, applies one operator of this package with
its production parameters and returns one row per document, pair or message.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm import codes, exact, jaccard, mixing, pieces, quality, repeats, resampling, sharding, tiling, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(folds: int, fold: int):
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.SparseModel:
    """The toxicity model, trained on the labelled documents outside the held-out third."""
    labels = _table(spark, folder, "labels").where(~_held_out(3, 1)).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.train(_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels stays unseen for evaluation."""
    docs = _table(spark, folder, "documents")
    return (toxicity.score(docs, toxicity_model(spark, folder))
            .select("doc_id", _held_out(3, 1).alias("held_out"), "score",
                    (F.col("score") >= 0.7).cast("int").alias("predicted")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group and number of links of every document."""
    return jaccard.similar_documents(_table(spark, folder, "documents")).select("doc_id", "group_id", "links")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of its words that is covered."""
    return tiling.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    plan, sizes = mixing.mixing_plan(_table(spark, folder, "documents"))
    return mixing.with_copies(sizes, plan).select("doc_id", "size", "source_size", "target",
                                                  (F.col("size") * F.col("copies")).alias("taken"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document when 16 shards share the bytes evenly."""
    places = sharding.shard_places(_table(spark, folder, "documents"), 16)
    return places.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                         F.col("slot").alias("virtual_slot"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels stays unseen for evaluation."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(~_held_out(5, 0)).select("doc_id", F.col("quality").alias("label"))
    return (quality.score(docs, quality.train(docs, labels))
            .select("doc_id", _held_out(5, 0).alias("held_out"), "score",
                    (F.col("score") >= 0.3).cast("int").alias("predicted")))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The row that stays for every document, among texts that differ in white space only."""
    return exact.equal_texts(_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document when passages of 200 bytes or more that occur twice are cut out."""
    return repeats.without_repeats(_table(spark, folder, "documents")).select(
        "doc_id", F.col("n_bytes").cast("long").alias("n_bytes"),
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def target_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents ranked by likeness to the benchmark's texts; the best quarter, with some noise, is drawn."""
    return resampling.ranked(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as four bytes, with what the compression loses per vector and per label."""
    rows = codes.whole_vectors(_table(spark, folder, "embeddings"))
    books = codes.train(rows)
    return codes.with_label_errors(codes.encoded(rows, books)).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def document_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids and back, with the bytes of it that the pieces span.

    ``model`` is the path of a model file; by default one in the folder that TOKENIZER_DIR names.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encoded(_table(spark, folder, "documents"), pieces.read_model(model)).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
        F.coalesce(F.array_max("ends"), F.lit(0).cast("long")).alias("spanned_bytes"))
