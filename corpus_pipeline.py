"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a Spark session, the output of the previous stage, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns,
regardless of their names. Texts are never truncated, null text is treated as empty, IDs may be null
or duplicated, and empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightledger.llm.decontamination import find_benchmark_passages
from nightledger.llm.frames import filter_preserving_columns
from nightledger.llm.jaccard_join import mark_similar_documents
from nightledger.llm.mixing import assign_cyclic_weights, plan_mix, repeat_rows
from nightledger.llm.quality import score_quality, train_quality_model
from nightledger.llm.sharding import assign_shards, write_shards
from nightledger.llm.tables import read_corpus_table
from nightledger.session import build_session
from nightledger.sources.tables import read_existing_table
from nightledger.storage import join, new_scratch_folder

MIN_QUALITY = 0.5
SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 16


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop documents below ``MIN_QUALITY``.

    Empty texts are scored like any other. If there are no labels, all documents are kept.
    """
    model = train_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    meets_threshold = col("score") >= MIN_QUALITY
    return filter_preserving_columns(
        docs, lambda df: score_quality(df, model).where(meets_threshold)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the earliest document in each cluster of near-duplicates.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles. Duplicate
    rows are reduced to one. Texts with no words never match and are all kept.
    """
    return filter_preserving_columns(
        docs, lambda df: mark_similar_documents(df, 5, 0.8).where("kept")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Empty texts are kept."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    is_clean = col("n_hit") == 0
    return filter_preserving_columns(
        docs, lambda df: find_benchmark_passages(df, benchmark).where(is_clean)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document up to three times so each source's share of words matches its weight.

    Null is treated as a separate source. Copies keep the original document ID.
    """
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    copies = col("copies")
    return filter_preserving_columns(
        docs, lambda df: repeat_rows(plan_mix(df, weights), copies)
    )


def cut_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, spreading out the copies created by mixing.

    Null text has size 1, and each duplicate row gets its own slot.
    """
    return assign_shards(docs, SHARDS, scatter_copies=True)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in a shared scratch directory."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scratch_dir = new_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(join(scratch_dir, name))
        docs = read_existing_table(spark, join(scratch_dir, name))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument("shards", help="a new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(run_pipeline(build_session("corpus"), args.tables), args.shards)


if __name__ == "__main__":
    main()
