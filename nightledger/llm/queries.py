"""Predefined reports over a folder containing ``documents``, ``labels`` and ``benchmark`` tables.

Each report applies one operator to all documents and returns one row per document.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from nightledger.llm.decontamination import find_benchmark_passages
from nightledger.llm.exact_dedup import mark_exact_copies
from nightledger.llm.frames import text_or_empty
from nightledger.llm.jaccard_join import mark_similar_documents
from nightledger.llm.language_model import score_language
from nightledger.llm.line_dedup import remove_repeated_lines
from nightledger.llm.mixing import assign_cyclic_weights, plan_mix
from nightledger.llm.quality import score_quality, train_quality_model
from nightledger.llm.sharding import assign_shards
from nightledger.llm.substring_dedup import remove_repeated_passages
from nightledger.llm.suffix_dedup import remove_later_passages
from nightledger.llm.tables import read_corpus_table


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each text's log10 probability, holding out 20% of the documents from training."""
    is_held_out = _is_in_fold(1, of=5)
    return score_language(
        read_corpus_table(spark, folder, "documents"), ~is_held_out
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report words sampled per document, with cyclic source weights 1, 2, 3 and up to 3 epochs."""
    docs = read_corpus_table(spark, folder, "documents")
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, (1, 2, 3)), share=1.0, max_epochs=3
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def later_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence in the corpus."""
    deduped = remove_later_passages(
        read_corpus_table(spark, folder, "documents"), min_words=50
    )
    return deduped.select(
        "doc_id", "n_words", "n_repeated", "n_removed", "removed_spans", "kept_text"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 10-gram benchmark overlap: the words and items that matched."""
    docs, items = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_passages(docs, items, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates by text and mark the largest id in each group as kept."""
    marked = mark_exact_copies(
        read_corpus_table(spark, folder, "documents"), keep="largest"
    )
    digest = sha2(text_or_empty(), 256).alias("text_sha256")
    return marked.select("doc_id", "keep_id", "group_size", "kept", digest)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that match an earlier line exactly or differ from it by one character."""
    deduped = remove_repeated_lines(read_corpus_table(spark, folder, "documents"))
    return deduped.select(
        "doc_id", "n_lines", "n_removed", "removed_lines", "kept_text"
    )


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a position in one of 16 byte-balanced shards, with a text checksum.

    Changing the shard count requires full resharding, so ``grown_shard`` is null.
    """
    docs = read_corpus_table(spark, folder, "documents")
    return assign_shards(
        docs.withColumn("text_crc32", crc32(text_or_empty())), shards=16
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each text's words in duplicated 35-word passages and hash the remaining words."""
    deduped = remove_repeated_passages(
        read_corpus_table(spark, folder, "documents"), min_words=35
    )
    kept_words = trim(regexp_replace("kept_text", r"\s{2,}|[\x09-\x0D]", " "))
    digest = sha2(kept_words, 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.85 on 4-word shingles."""
    docs = read_corpus_table(spark, folder, "documents")
    marked = mark_similar_documents(docs, shingle_words=4, threshold=0.85)
    return marked.select("doc_id", "n_shingles", "component_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out 25% of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    is_held_out = _is_in_fold(2, of=4)
    return score_quality(
        docs, train_quality_model(docs, labels.where(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.7).cast("int").alias("predicted"),
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` among ``of`` folds. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
