"""Exact document deduplication using only built-in DataFrame functions."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    get,
    isnotnull,
    lit,
    md5,
    struct,
    when,
)

from nightledger.llm.frames import Corpus, make_struct, text_or_empty


def mark_exact_copies(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    content_hash: Callable[[Column], Column] = md5,
) -> DataFrame:
    """Mark exact duplicates by adding ``keep_id``, ``group_size`` and ``kept`` columns.

    ``keep`` selects whether the smallest or largest ID is retained for each distinct text.

    Documents are grouped by a 128-bit hash. Texts that share a hash are then compared byte for byte,
    so a collision never drops a document. Duplicates are partially aggregated before the shuffle,
    and the joins can split a group across tasks, so no task needs to hold an entire group.

    Null and empty texts are treated as equal. Exactly one row is kept per text, even among duplicate
    rows. A row with a null ID is kept only if its group has no non-null ID, in which case
    ``keep_id`` is null.
    """
    agg_func = {"smallest": F.min, "largest": F.max}[keep]
    corpus = Corpus(docs)
    digest = content_hash(text_or_empty())
    duplicate_digests = (
        corpus.select(digest.alias("digest"))
        .groupBy("digest")
        .count()
        .where("count > 1")
    )
    row_with_id = when(isnotnull("doc_id"), col("row"))
    texts_by_digest = (
        corpus.texts_for(duplicate_digests, key=digest)
        .groupBy("text")
        .agg(
            agg_func("doc_id").alias("keep_id"),
            coalesce(agg_func(row_with_id), agg_func("row")).alias("keep_row"),
            count("*").alias("size"),
        )
        .groupBy(digest.alias("digest"))
        .agg(
            collect_list(struct("text", "keep_id", "keep_row", "size")).alias("groups")
        )
    )

    def build_dedup_result(match: Column) -> Column:
        group = get(
            F.filter(match["groups"], lambda group: group["text"] == text_or_empty()), 0
        )
        return make_struct(
            keep_id=coalesce(group["keep_id"], "doc_id"),
            group_size=coalesce(group["size"], lit(1)),
            kept=coalesce(group["keep_row"] == corpus.row, lit(True)),
        )

    return corpus.annotated(texts_by_digest, build_dedup_result, key=digest)
