"""Exact and near-duplicate line removal by edit distance, using only built-in DataFrame functions.

A *deletion variant* of a line has one *gap* per allowed edit, and each gap deletes zero or one
character. Two lines are within the edit distance threshold if and only if they share a variant with
the same gap positions (Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries",
2007). All lines that share a variant are within the threshold of each other, so each only needs to
be compared with the earliest one.

A corpus has more variants than characters, and nearly all of them are unique. To prune them early,
variants are first hashed in *bundles*: variants whose gaps fall in the same segments of a line are
identical outside those segments. Only bundles shared with another line are refined further, down to
individual variants.
"""

from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    floor,
    inline,
    inline_outer,
    least,
    levenshtein,
    lit,
    posexplode,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from nightledger.llm.frames import Corpus, materialize, make_struct, text_or_empty
from nightledger.operators.scaling import skew_aware_join

# Approximate number of narrower bundles that each refinement step splits a bundle into.
_FAN_OUT = 16

# Matches any line that is not blank.
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_fuzzy_chars: int = 20
) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus.

    Two lines match if their Levenshtein distance is at most ``max_edits`` and both have at least
    ``min_fuzzy_chars`` characters. Shorter lines must match exactly, to avoid false positives. Text
    is split on line feeds and compared against the original input, so the earlier line may itself
    be removed. Adds ``n_lines``, ``n_removed``, ``removed_lines`` (zero-based line numbers) and
    ``kept_text``. Each edit beyond the first multiplies the cost for similar lines by their length.

    Blank lines are treated as formatting and always kept. Null or empty text counts as one blank
    line. Among duplicate rows, exactly one is treated as the earliest. Line length is not limited.
    """
    if not 0 <= 2 * max_edits < min_fuzzy_chars:
        raise ValueError(
            "max_edits must be at least 0 and less than half of min_fuzzy_chars"
        )
    corpus = Corpus(docs)
    candidates = materialize(_find_candidate_lines(corpus, max_edits, min_fuzzy_chars))
    distinct_lines = materialize(
        candidates.groupBy("line").agg(F.min("place").alias("place"))
    )
    duplicates = candidates.select("place").join(distinct_lines, "place", "left_anti")
    if max_edits:
        fuzzy_candidates = distinct_lines.where(F.length("line") >= min_fuzzy_chars)
        duplicates = duplicates.union(
            _find_near_duplicate_lines(fuzzy_candidates, max_edits)
        )
    line_numbers = sort_array(collect_set("place.number")).alias("numbers")
    return corpus.annotated(
        duplicates.groupBy("place.row").agg(line_numbers), _remove_lines
    )


def _find_candidate_lines(
    corpus: Corpus, max_edits: int, min_fuzzy_chars: int
) -> DataFrame:
    """Return the ``place`` and text of each line that shares a blocking key with another line.

    By the pigeonhole principle, at least one of ``max_edits + 1`` chunks is unchanged, although
    earlier edits may shift it. The chunk length is rounded down to a power of two so that lines of
    similar length usually use the same value.
    """

    def chunk_length(length: Column) -> Column:
        return F.pow(2, F.length(F.bin(floor(length / (max_edits + 1)))) - 1).cast(
            "int"
        )

    def blocking_keys(width: Column) -> Column:
        shifts = [(i, shift) for i in range(max_edits) for shift in range(-i, i + 1)]
        chunks = [
            (i, substring("line", i * width + shift + 1, width)) for i, shift in shifts
        ]
        chunks.append((max_edits, right("line", width)))
        return array(*(xxhash64(lit(i), chunk) for i, chunk in chunks))

    length, chunk_len, min_chunk_len = map(col, ("length", "own", "shortest"))
    keys = (
        when(length < min_fuzzy_chars, array(xxhash64("line")))
        .when(chunk_len == min_chunk_len, blocking_keys(chunk_len))
        .otherwise(concat(blocking_keys(chunk_len), blocking_keys(min_chunk_len)))
    )
    line_keys = (
        corpus.texts()
        .select("row", posexplode(split("text", "\n")).alias("number", "line"))
        .where(col("line").rlike(_NON_WHITESPACE_PATTERN))
        .withColumn("length", F.length("line"))
        .withColumns(
            {"own": chunk_length(length), "shortest": chunk_length(length - max_edits)}
        )
        .select(struct("row", "number").alias("place"), explode(keys).alias("key"))
    )
    candidates = (
        _filter_shared_keys(line_keys)
        .groupBy("place.row")
        .agg(collect_set("place.number").alias("numbers"))
    )

    def select_lines(lines: Column) -> Column:
        return transform(
            "numbers", lambda number: make_struct(number=number, line=lines[number])
        )

    lines = corpus.texts_for(candidates).select(
        "row", inline_outer(_apply_to_lines(select_lines))
    )
    return lines.select(struct("row", "number").alias("place"), "line")


def _filter_shared_keys(df: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` occurs at multiple positions, without sending a hot key to one task."""
    is_shared = (
        "min(place.row) < max(place.row) OR min(place.number) < max(place.number)"
    )
    shared_keys = df.groupBy("key").agg(expr(is_shared).alias("shared")).where("shared")
    return skew_aware_join(df, shared_keys.select("key"), ["key"], "left_semi")


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Given distinct lines, return the ``place`` of each within ``max_edits`` of an earlier one."""

    def initial_bundle(deletions: tuple[int, ...]) -> Column:
        last = F.length("line") - sum(deletions)
        return array(
            *(make_struct(first=lit(0), last=last, deleted=lit(n)) for n in deletions)
        )

    lines = lines.withColumn(
        "bundles", array(*map(initial_bundle, product((0, 1), repeat=max_edits)))
    )
    num_splits = max_edits + 1
    refine_splits = max(2, round(_FAN_OUT ** (1 / max_edits)))
    while _max_gap_width(lines) > refine_splits:
        shared = _filter_shared_keys(_split_segments(lines, max_edits, num_splits))
        shared = shared.groupBy("place").agg(collect_list("gaps").alias("bundles"))
        lines = materialize(lines.drop("bundles").join(shared, "place"))
        num_splits = refine_splits

    variants = _split_segments(lines, max_edits, refine_splits)
    earliest = variants.groupBy("key").agg(
        F.min(struct("place", "gaps")).alias("first")
    )
    pairs = (
        skew_aware_join(variants, earliest, ["key"], "inner")
        .where("place > first.place")
        .groupBy("place", col("first.place").alias("earlier"))
        .agg(
            F.min(make_struct(gaps=col("gaps"), other_gaps=col("first.gaps"))).alias(
                "variant"
            )
        )
        .join(lines.select("place", "line"), "place")
    )
    other_lines = lines.selectExpr("place AS earlier", "line AS other")
    outside, inside = _split_line_by_gaps("line", col("variant.gaps"), max_edits)
    other_outside, other_inside = _split_line_by_gaps(
        "other", col("variant.other_gaps"), max_edits
    )
    # Levenshtein is slow on long lines, so skip the identical segments, which add no distance.
    distance = sum(map(levenshtein, inside, other_inside))
    is_match = (array(*outside) == array(*other_outside)) & (distance <= max_edits)
    return (
        skew_aware_join(pairs, other_lines, ["earlier"], "inner")
        .where(is_match)
        .select("place")
    )


def _max_gap_width(lines: DataFrame) -> int:
    """Return the maximum number of possible positions for a gap, across all bundles."""
    gaps = lines.select(inline(flatten("bundles")))
    return gaps.agg(expr("max(last - first + 1)")).first()[0] or 0


def _split_segments(lines: DataFrame, max_edits: int, num_splits: int) -> DataFrame:
    """Split each bundle's segments ``num_splits`` ways and compute a hash ``key`` per new bundle.

    A bundle is an ordered array of ``gaps``, each between ``first`` and ``last`` in the variant.
    """
    bundles = lines.select("place", "line", explode("bundles").alias("wide"))
    refined_gaps = []
    for i in range(max_edits):
        gap, first_col = col("wide")[i], f"first_{i}"
        step = floor((gap["last"] - gap["first"]) / num_splits).cast("int") + 1
        bundles = bundles.withColumn(
            first_col, explode(sequence(gap["first"], gap["last"], step))
        )
        last = least(col(first_col) + step - 1, gap["last"])
        if i:
            bundles = bundles.where(col(f"first_{i - 1}") <= last)
        refined_gaps.append(
            make_struct(first=col(first_col), last=last, deleted=gap["deleted"])
        )
    outside, _ = _split_line_by_gaps("line", col("gaps"), max_edits)
    key = xxhash64("gaps.first", "gaps.last", *outside).alias("key")
    return bundles.withColumn("gaps", array(*refined_gaps)).select("place", "gaps", key)


def _split_line_by_gaps(
    line_col: str, gaps: Column, max_edits: int
) -> tuple[list[Column], list[Column]]:
    """Return the substrings of a line that are outside and inside its gap segments."""
    outside = []
    inside = []
    offset = lit(0)
    num_deleted = lit(0)
    for gap in (gaps[i] for i in range(max_edits)):
        start = gap["first"] + num_deleted
        num_deleted = num_deleted + gap["deleted"]
        outside.append(substring(line_col, offset + 1, start - offset))
        offset = gap["last"] + num_deleted
        inside.append(substring(line_col, start + 1, offset - start))
    return [*outside, substr(line_col, offset + 1)], inside


def _remove_lines(found: Column) -> Column:
    removed_indices = coalesce(found["numbers"], array().cast("array<int>"))

    def build_result(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), removed_indices)
        return make_struct(
            n_lines=size(lines).cast("bigint"),
            n_removed=size(removed_indices).cast("bigint"),
            removed_lines=removed_indices,
            kept_text=array_join(transform(kept_indices, lambda i: lines[i]), "\n"),
        )

    return _apply_to_lines(build_result)


def _apply_to_lines(func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to a document's lines, splitting the text once however often they are read."""
    return transform(array(split(text_or_empty(), "\n")), func)[0]
