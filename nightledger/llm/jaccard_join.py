"""Near-duplicate clustering with an exact Jaccard similarity join on sets of word shingles.

Implements Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set
Similarity Joins" (2015), using the set partitions from :mod:`nightledger.llm.shingles`:

1. Prefilter sets with too many unshared segments to have a match. This removes most of a corpus.
2. Deduplicate the remaining texts into one *node* each, and build an inverted index of each
   segment's subset and its *deletions* (the subset with one shingle removed).
3. Probe the index. A subset finds all matches with no difference in that segment; adding the
   deletions finds those with one. Probing more of these *units* than the allowed number of
   differences finds every match, so each node picks the units with the shortest posting lists.
4. Verify candidate pairs on their words, and compute connected components from the resulting edges.

In a large cluster of near-duplicates even the shortest posting lists are long, and generating all
pairs would be quadratic. Such nodes are first compared with a few pivots, which connects the
cluster's core. One edge is enough to merge two components, so the most likely pair between them is
verified next. Finally, all remaining cross-component pairs are verified unless exact overlap bounds
(Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008) rule them out.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    log,
    monotonically_increasing_id,
    pmod,
    row_number,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from nightledger.llm.arrays import build_list_array, lengths_to_segment_ids
from nightledger.llm.batches import Columns, flat_map_texts, map_batches
from nightledger.llm.frames import Corpus, materialize
from nightledger.llm.packed_counts import count_shared_signatures
from nightledger.llm.shingles import SetPartitions, JaccardThreshold
from nightledger.operators.components import connected_components
from nightledger.operators.scaling import skew_aware_join, prevent_inlining, salted_join

_POSTING_LIST_KEYS = ["signature", "deleted"]
_CLASS_KEYS = ["shingle", "other_size", "other_inside"]
_PIVOTS_PER_NODE = 2
_NUM_SKETCHES = 2
_SKETCH_BLOCKS = 16
_TILE_NODES = 128
_EDGES_PER_TASK = 2**20


def mark_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    max_postings: int = 16,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept``, which is true for one row per component.

    Text is split on whitespace and ASCII-lowercased. A document's set holds its distinct n-grams
    of ``shingle_words`` words, or a single shingle if the document is shorter. Two documents match
    if their Jaccard similarity is at least ``threshold``, and ``component_id`` is the smallest id in
    the connected component. Posting lists longer than ``max_postings`` use the large-cluster
    strategy, which gives the same result.

    A null text, or one without words, matches nothing. Duplicate rows match like any other copies.
    ``component_id`` is null only if every id in the component is null.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be in (0, 1], and a shingle must have a word"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    similarity = JaccardThreshold(shingle_words, ratio.numerator, ratio.denominator)
    corpus = Corpus(docs)
    doc_nodes = materialize(_prefilter_documents(corpus, similarity))
    representatives = doc_nodes.where("row = node").select("row", "size")
    nodes = materialize(
        corpus.texts_for(representatives).selectExpr("row AS node", "size", "text")
    )
    doc_roots = skew_aware_join(
        doc_nodes, _find_components(nodes, similarity, max_postings), ["node"]
    )
    doc_roots = doc_roots.withColumn("root", coalesce("root", "node", "row"))
    component_ids = corpus.select("doc_id").toDF("root", "component_id")
    return corpus.annotated(
        skew_aware_join(doc_roots, component_ids, ["root"]).selectExpr(
            "row", "size AS n_shingles", "component_id", "row = root AS kept"
        )
    )


def _prefilter_documents(corpus: Corpus, similarity: JaccardThreshold) -> DataFrame:
    """Return each row's set ``size`` and the ``node`` of its text, or null if it cannot match."""

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        sets = similarity.hashed_sets(batch["text"])
        parts = SetPartitions(sets, similarity)
        return {
            **{name: batch[name].take(parts.owner) for name in ("row", "digest")},
            "size": sets.sizes[parts.owner],
            "needed": parts.segments - parts.any_way,
            "signatures": build_list_array(
                parts.subsets.view(np.int64), parts.partition, len(parts.owner)
            ),
        }

    texts = corpus.texts().withColumn("digest", unhex(sha2("text", 256)))
    schema = "row long, digest binary, size long, needed long, signatures array<long>"
    signatures = flat_map_texts(texts, compute_signatures, schema)
    signatures = materialize(
        signatures.withColumn("owner", monotonically_increasing_id())
    )
    flagged = (
        signatures.join(count_shared_signatures(signatures), "owner", "left")
        .groupBy("row", "digest", "size")
        .agg(F.expr("size > 0 AND bool_or(ifnull(shared, 0) >= needed)").alias("open"))
    )
    flagged = materialize(flagged)
    representatives = (
        flagged.where("open").groupBy("digest").agg(F.min("row").alias("node"))
    )
    return skew_aware_join(flagged, representatives, ["digest"]).select(
        "row", "size", "node"
    )


def _find_components(
    nodes: DataFrame, similarity: JaccardThreshold, max_postings: int
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component."""
    postings = materialize(_find_shared_postings(nodes, similarity))
    index = postings.where("home")
    probes = materialize(_select_cheapest_probes(postings, max_postings))
    candidates = index.selectExpr(
        *_POSTING_LIST_KEYS, "node AS other", "size AS other_size"
    )
    pairs = skew_aware_join(
        probes.where("NOT crowded"), candidates, _POSTING_LIST_KEYS, "inner"
    )
    pairs = pairs.where(_size_filter_sql(similarity)).select("node", "other")
    hot_probes = probes.where("crowded")
    if hot_probes.isEmpty():
        return _merge_components(_verified(pairs, nodes, similarity))

    hot_keys = hot_probes.select(*_POSTING_LIST_KEYS).distinct()
    hot_postings = materialize(
        skew_aware_join(index, hot_keys, _POSTING_LIST_KEYS, "left_semi")
    )
    roots = _merge_components(
        _verified(
            pairs.union(_generate_pivot_pairs(hot_probes, hot_postings)),
            nodes,
            similarity,
        )
    )
    hot_nodes = hot_probes.select("node").union(hot_postings.select("node")).distinct()
    rare = materialize(_select_rare_shingles(nodes.join(hot_nodes, "node"), similarity))
    for find_pairs in (_find_nearest_pairs, _find_cross_component_pairs):
        wanted, class_members = _find_candidate_classes(rare, roots)
        if wanted.isEmpty():
            break
        edges = _verified(
            find_pairs(wanted, class_members, similarity), nodes, similarity
        )
        roots = _merge_components(roots.union(edges))
    return roots


def _find_shared_postings(nodes: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    """Return the subset and deletion postings that match another, with posting list lengths."""

    def build_postings(batch: pa.RecordBatch) -> Columns:
        parts = SetPartitions(similarity.hashed_sets(batch["text"]), similarity)
        deletions, source_subset_ids = parts.deletions()
        subset_ids = np.append(np.arange(len(parts.subsets)), source_subset_ids)
        partition = parts.partition[subset_ids]
        return {
            **{
                name: batch[name].take(parts.owner[partition])
                for name in ("node", "size")
            },
            "signature": np.append(parts.subsets, deletions).view(np.int64),
            "deleted": np.arange(len(subset_ids)) >= len(parts.subsets),
            "home": parts.home[partition],
            "band": parts.band[partition],
            "segment": parts.segment[subset_ids],
            "spare": (2 * parts.segments - parts.downward - 1)[partition],
        }

    signature_schema = "signature long, deleted boolean, home boolean"
    list_lengths = (
        flat_map_texts(nodes, build_postings, signature_schema)
        .groupBy("signature")
        .agg(
            F.expr("count_if(home AND NOT deleted) AS subsets"),
            F.expr("count_if(home AND deleted) AS deletions"),
            F.expr("count(*) > 1 AND bool_or(home) AND NOT bool_and(deleted) AS meets"),
        )
    )
    posting_schema = (
        f"{signature_schema}, node long, size int, band tinyint, segment int, spare int"
    )
    postings = flat_map_texts(nodes, build_postings, posting_schema)
    return skew_aware_join(
        postings, list_lengths.where("meets").drop("meets"), ["signature"], "inner"
    )


def _select_cheapest_probes(postings: DataFrame, max_postings: int) -> DataFrame:
    """Select the posting lists each node probes, skipping its ``spare`` most expensive units.

    A segment's second unit depends on its first, so its cost is cumulative.
    """
    probes = postings.selectExpr(
        "node",
        "size",
        "band",
        "segment",
        "spare",
        "signature",
        """inline(if(
            deleted,
            array((2, false, subsets + 0)),
            array((1, false, subsets - int(home)), (2, true, deletions + 0))
        )) AS (unit, deleted, cost)""",
    )
    band_window = Window.partitionBy("node", "band")
    cumulative_cost = F.sum("cost").over(
        Window.partitionBy("node", "band", "segment").orderBy("unit")
    )
    cost_rank = dense_rank().over(
        band_window.orderBy(desc("price"), "segment", desc("unit"))
    )
    return (
        probes.repartition("node")
        .withColumn("price", cumulative_cost)
        .withColumn("dearness", cost_rank)
        .where("dearness > spare AND cost > 0")
        .withColumn(
            "crowded", F.max("cost").over(Window.partitionBy("node")) > max_postings
        )
        .select("node", "size", "crowded", *_POSTING_LIST_KEYS)
    )


def _size_filter_sql(similarity: JaccardThreshold) -> str:
    """Build a predicate that keeps each pair once, larger set first, if the sizes allow a match."""
    return (
        "(other_size < size OR other_size = size AND other < node)"
        f" AND other_size * {similarity.whole}L >= size * {similarity.part}L"
    )


def _generate_pivot_pairs(hot_probes: DataFrame, hot_postings: DataFrame) -> DataFrame:
    """Pair each probing node with pivots: its posting lists' members with the most common subsets."""
    log_frequency = F.sum(when(~col("deleted"), log("subsets")).otherwise(0))
    scored = hot_postings.withColumn(
        "usual", log_frequency.over(Window.partitionBy("node"))
    )
    pivots = scored.groupBy(*_POSTING_LIST_KEYS).agg(
        F.max(struct("usual", "node")).alias("pivot")
    )
    pivot_window = Window.partitionBy("node").orderBy(desc("pivot"))
    return (
        skew_aware_join(hot_probes, pivots, _POSTING_LIST_KEYS, "inner")
        .withColumn("rank", dense_rank().over(pivot_window))
        .where(f"rank <= {_PIVOTS_PER_NODE} AND pivot.node != node")
        .selectExpr("node", "pivot.node AS other")
    )


def _find_candidate_classes(
    rare: DataFrame, roots: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each node's candidate classes, and the class members hash-bucketed by ``strip``.

    A class groups the nodes that share a rare shingle, have the same size, and are all inside or all
    outside the shingle's largest component. Nodes inside that component skip its own classes.
    """
    node_roots = rare.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    component_sizes = roots.groupBy("root").agg(count("*").alias("weight"))
    postings = materialize(
        skew_aware_join(node_roots, component_sizes, ["root"])
    ).selectExpr("*", "inline(rarest)")
    largest_components = postings.groupBy("shingle").agg(
        F.max(struct("weight", "root"))["root"].alias("lead")
    )
    columns = (
        "shingle",
        "node",
        "size",
        "root",
        "reach",
        "sketch",
        "root = lead AS inside",
    )
    postings = materialize(
        skew_aware_join(postings, largest_components, ["shingle"]).selectExpr(*columns)
    )
    class_members = postings.toDF(
        "shingle", "other", *(f"other_{name}" for name in postings.columns[2:])
    )
    classes = class_members.groupBy(*_CLASS_KEYS).agg(
        F.max("other_reach").alias("widest"),
        ceil(count("*") / _TILE_NODES).alias("strips"),
    )
    wanted = skew_aware_join(postings, classes, ["shingle"], "inner").where(
        "other_size <= least(size, reach) AND size <= widest AND NOT (inside AND other_inside)"
    )
    wanted = materialize(wanted)
    class_members = skew_aware_join(
        class_members,
        wanted.select(*_CLASS_KEYS, "strips").distinct(),
        _CLASS_KEYS,
        "inner",
    )
    bucket = pmod(xxhash64("other", "shingle"), "strips")
    return wanted, class_members.withColumn("strip", bucket).drop("strips")


def _find_nearest_pairs(
    wanted: DataFrame, class_members: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """For each ordered pair of components, return the candidate pair with the nearest sketches.

    Only the first bucket of each class is searched, regardless of class size, so the work is
    linear in the number of nodes.
    """
    member = struct("other", "other_root", "other_reach", "other_sketch")
    first_buckets = (
        class_members.where("strip = 0")
        .groupBy(*_CLASS_KEYS)
        .agg(collect_list(member).alias("members"))
    )
    excess_exprs = _sketch_excess_exprs(similarity, "member.other_sketch")
    nearest_sql = f"""array_min(transform(
        filter(members, member -> member.other_root != root AND size <= member.other_reach
            AND {_all_non_positive_sql(excess_exprs)}),
        member -> struct(greatest({", ".join(excess_exprs)}) AS excess, node,
            member.other AS other, member.other_root AS other_root)
    ))"""
    return (
        skew_aware_join(wanted, first_buckets, _CLASS_KEYS, "inner")
        .select("root", prevent_inlining(F.expr(nearest_sql)).alias("pair"))
        .where("pair IS NOT NULL")
        .groupBy("root", "pair.other_root")
        .agg(F.min("pair").alias("pair"))
        .select("pair.node", "pair.other")
    )


def _find_cross_component_pairs(
    wanted: DataFrame, class_members: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Return all cross-component pairs that pass the size bounds and the sketch filter."""
    # Large classes are already bucketed; the salted join splits each bucket's probe side into tiles.
    wanted = wanted.withColumn("strip", F.expr("explode(sequence(0, strips - 1))"))
    return (
        salted_join(wanted, class_members, [*_CLASS_KEYS, "strip"], "node", _TILE_NODES)
        .where(
            f"root != other_root AND size <= other_reach AND {_size_filter_sql(similarity)}"
        )
        .where(_all_non_positive_sql(_sketch_excess_exprs(similarity, "other_sketch")))
        .select("node", "other")
    )


def _sketch_excess_exprs(similarity: JaccardThreshold, other_col: str) -> list[str]:
    """Build one SQL expression per sketch, positive if the Hamming distance rules out a match."""
    numerator = similarity.part
    denominator = similarity.whole
    distances = [
        f"bit_count(sketch[{n}] ^ {other_col}[{n}])"
        for n in range(_NUM_SKETCHES * _SKETCH_BLOCKS)
    ]
    bound = f"(size + other_size) * {denominator - numerator}"
    return [
        f"({' + '.join(distances[start : start + _SKETCH_BLOCKS])}) * {denominator + numerator}L - {bound}"
        for start in range(0, len(distances), _SKETCH_BLOCKS)
    ]


def _all_non_positive_sql(exprs: Iterable[str]) -> str:
    return " AND ".join(f"{expr} <= 0" for expr in exprs)


def _select_rare_shingles(nodes: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    """Return each node's ``sketch`` and its ``rarest`` shingles for prefix filtering.

    These are the shingles that could be the rarest one shared with a match. Any other shared shingle
    must then be more frequent, which bounds the overlap and so the match's maximum size, ``reach``.
    """

    def extract_shingles(batch: pa.RecordBatch) -> Columns:
        sets = similarity.hashed_sets(batch["text"])
        # Two differences that cancel out in one sketch rarely do so in another.
        sketches = [
            sets.sketches(_SKETCH_BLOCKS, seed) for seed in range(_NUM_SKETCHES)
        ]
        return {
            **{name: batch[name] for name in ("node", "size")},
            "shingles": build_list_array(
                sets.values.view(np.int64),
                lengths_to_segment_ids(sets.sizes),
                len(batch),
            ),
            "sketch": list(np.hstack(sketches)),
        }

    schema = "node long, size long, shingles array<long>, sketch array<long>"
    sets = materialize(flat_map_texts(nodes, extract_shingles, schema))
    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    frequency = postings.groupBy("shingle").count().where("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    numerator = similarity.part
    denominator = similarity.whole
    return (
        skew_aware_join(postings, frequency, ["shingle"], "inner")
        .withColumn("overlap", row_number().over(frequency_window))
        .withColumn(
            "reach",
            F.expr(f"overlap * {numerator + denominator}L DIV {numerator} - size"),
        )
        .where(f"reach * {denominator} >= size * {numerator}")
        .groupBy("node")
        .agg(collect_list(struct("shingle", "reach")).alias("rarest"))
        .join(sets.select("node", "size", "sketch"), "node")
    )


def _verified(
    pairs: DataFrame, nodes: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Return the pairs that meet the similarity threshold, as (``node``, ``root``) edges."""

    def verify(batch: pa.RecordBatch) -> Columns:
        is_match = similarity.linked(batch["text"], batch["other_text"])
        return {
            "node": batch["node"].filter(is_match),
            "root": batch["other"].filter(is_match),
        }

    texts = nodes.select("node", "text")
    pairs = skew_aware_join(pairs.distinct(), texts, ["node"], "inner")
    pairs = skew_aware_join(
        pairs, texts.toDF("other", "other_text"), ["other"], "inner"
    )
    return flat_map_texts(pairs, verify, "node long, root long")


def _merge_components(edges: DataFrame) -> DataFrame:
    """Compute connected components, merging within each partition first to reduce iterations."""

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        if not (
            edge_arrays := [
                np.stack([batch["node"], batch["root"]]) for batch in batches
            ]
        ):
            return
        ids, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
        parent = np.arange(len(ids))
        while np.ptp(roots := parent[endpoints.reshape(2, -1)], axis=0).any():
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
        yield {"node": ids, "root": ids[parent]}

    edges = materialize(edges)
    num_partitions = max(1, math.ceil(edges.count() / _EDGES_PER_TASK))
    merged = map_batches(
        edges.repartition(num_partitions), merge_partition, "node long, root long"
    )
    return connected_components(merged, scope=[])
