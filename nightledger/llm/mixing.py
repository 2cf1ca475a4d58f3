"""Mix data sources to target weights using balanced sampling.

Implements Deville and Tillé, "Efficient Balanced Sampling: The Cube Method" (2004). In the *flight
phase*, each document's inclusion probability follows a random walk towards 0 or 1, constrained to
preserve its source's expected word and document counts. Inclusion probabilities are preserved in
expectation until only a few documents remain undecided. The *landing phase* then enumerates all
roundings of those and picks the one closest to the target totals.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    try_divide,
    when,
    xxhash64,
)

from nightledger.llm.frames import (
    Corpus,
    literal_array,
    materialize,
    with_row_number,
    private_name,
    text_or_empty,
)
from nightledger.llm.words import NON_WHITESPACE_PATTERN
from nightledger.operators.scaling import skew_aware_join

# Undecided documents per source left for the landing phase; few enough to enumerate all roundings.
_LANDING_SIZE = 8

# Undecided documents carried over per block, so that later rounds can still balance long documents.
_CARRYOVER_SIZE = 32


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), "rank", asc_nulls_last("source")
    )
    weight = literal_array(weights, "double")[(col("rank") % len(weights)).cast("int")]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    block_rows: int = 2048,
) -> DataFrame:
    """Add ``size`` in words, ``source_size``, the source's ``target``, and ``copies`` to sample.

    ``weights`` has ``source`` and ``weight`` columns. The word budget is ``share`` times the corpus
    word count, allocated by weight. Each source is capped at ``max_epochs`` times its word count,
    and any excess is redistributed to the others. Each source's sampled word count is within half a
    document of its target, and the result is independent of input partitioning. Each task samples
    blocks of about ``block_rows`` documents from one source, and undecided documents are merged
    into fewer blocks each round.

    Null is treated as a regular source. Sources with no positive weight or no words are not
    sampled, and multiple weights for a source are summed. Empty texts have size 0 and use their
    source's inclusion probability. Duplicate rows are sampled individually.
    """
    if block_rows < 2 * _CARRYOVER_SIZE:
        raise ValueError(f"block_rows must be at least {2 * _CARRYOVER_SIZE}")
    corpus = Corpus(docs)
    word_count = regexp_count(text_or_empty(), lit(NON_WHITESPACE_PATTERN)).cast(
        "bigint"
    )
    doc_sizes = materialize(corpus.select("source", word_count.alias("size")))
    sources = _compute_source_targets(doc_sizes, weights, share, max_epochs)
    epochs = coalesce(try_divide("target", "source_size"), lit(0.0))
    units = skew_aware_join(
        doc_sizes, sources, ["source"], nulls_match=["source"]
    ).select(
        "row",
        "source",
        "size",
        "source_size",
        "target",
        floor(epochs).alias("certain"),
        (epochs % 1).alias("chance"),
        ceil(col("documents") / block_rows).alias("blocks"),
    )
    merge_factor = block_rows // _CARRYOVER_SIZE
    max_blocks = math.ceil(
        (sources.agg(F.max("documents")).first()[0] or 0) / block_rows
    )
    decided = []
    while max_blocks > 1:
        units = materialize(_sample_blocks(units, seed))
        decided.append(units.where("chance IN (0, 1)"))
        units = units.where("chance NOT IN (0, 1)")
        units = units.withColumn("blocks", ceil(col("blocks") / merge_factor))
        max_blocks = math.ceil(max_blocks / merge_factor)
    copies = (col("certain") + col("chance")).cast("int").alias("copies")
    plan = reduce(DataFrame.union, decided, _sample_blocks(units, seed))
    return corpus.annotated(plan.select("row", "size", "source_size", "target", copies))


def repeat_rows(docs: DataFrame, copies: Column) -> DataFrame:
    """Apply a sampling plan by repeating each row ``copies`` times."""
    temp_col = private_name("copy")
    return docs.withColumn(temp_col, explode(array_repeat(lit(0), copies))).drop(
        temp_col
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate target word counts by water-filling, so uncapped sources absorb any shortfall."""
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    weights = (
        weights.where("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    sources = materialize(
        skew_aware_join(totals, weights, ["source"], nulls_match=["source"])
    )
    weight = coalesce(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_epochs)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = (share * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _sample_blocks(units: DataFrame, seed: int) -> DataFrame:
    """Run one sampling round, leaving a few documents per block undecided.

    Sources with a single block are fully decided.
    """

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "descending"), ("row", "ascending")])
        num_blocks = block["blocks"][0].as_py()
        rng = np.random.default_rng(
            [seed % 2**64, num_blocks, block["row"][0].as_py() % 2**64]
        )
        probs = block["chance"].to_numpy().copy()
        sizes = block["size"].to_numpy().astype(float)
        _run_flight_in_triples(probs, sizes, rng)
        if num_blocks == 1:
            _run_flight_longest_first(probs, sizes, rng)
            _run_landing_phase(probs, sizes)
        return block.set_column(
            block.schema.get_field_index("chance"), "chance", pa.array(probs)
        )

    block_id = pmod(xxhash64(lit(seed), "blocks", "row"), "blocks")
    units = units.withColumn("block", block_id)
    return (
        units.groupBy("source", "block")
        .applyInArrow(sample_block, units.schema)
        .drop("block")
    )


def _undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _run_flight_in_triples(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> None:
    """Run vectorised flight steps on triples of documents, updating ``probs`` in place.

    Any three documents have a direction that preserves both totals, so triples are independent.
    """
    while len(undecided := _undecided_indices(probs)) > _CARRYOVER_SIZE:
        num_triples = min(len(undecided) // 3, len(undecided) - _CARRYOVER_SIZE)
        triples = undecided[: 3 * num_triples].reshape(num_triples, 3)
        directions = np.cross(sizes[triples], np.ones(3))
        directions[~directions.any(axis=1)] = (1, -1, 0)
        probs[triples] = _take_flight_step(probs[triples], directions, rng)


def _run_flight_longest_first(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> None:
    """Run flight steps in the balanced direction that moves the longest undecided document most."""
    while len(undecided := _undecided_indices(probs)) > _LANDING_SIZE:
        constraints = np.stack([sizes[undecided], np.ones(len(undecided))])
        null_space = np.linalg.svd(constraints).Vh[len(constraints) :]
        direction = null_space[:, 0] @ null_space
        if np.abs(direction).max() < 1e-9:
            direction = null_space[0]
        probs[undecided] = _take_flight_step(
            probs[undecided][None], direction[None], rng
        )[0]


def _take_flight_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row of ``probs`` forward or backward to a cube face, preserving its expectation."""

    def max_step(direction: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            return (np.where(direction > 0, 1 - probs, probs) / np.abs(direction)).min(
                axis=1
            )

    forward = max_step(directions)
    backward = max_step(-directions)
    step = np.where(
        rng.random(len(probs)) * (forward + backward) < backward, forward, -backward
    )
    updated = probs + step[:, None] * directions
    return np.where(np.abs(updated - 0.5) > 0.5 - 1e-12, updated > 0.5, updated)


def _run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> None:
    """Round ``probs`` in place to minimise word count error, with document count error under two."""
    undecided = _undecided_indices(probs)
    roundings = np.array(list(product((0, 1), repeat=len(undecided))))
    deltas = roundings - probs[undecided]
    errors = np.where(
        np.abs(deltas.sum(axis=1)) < 2 - 1e-9, np.abs(deltas @ sizes[undecided]), np.inf
    )
    probs[undecided] = roundings[errors.argmin()]
