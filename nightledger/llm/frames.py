"""DataFrame helpers shared by the corpus operators. All of them run in the JVM."""

import threading
import uuid
from collections.abc import Callable, Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    split,
    struct,
    to_json,
    xxhash64,
)

from nightledger.operators.scaling import (
    skew_aware_join,
    checkpoint_reliably,
    prevent_inlining,
)

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTING_LOCK = threading.Lock()

_READ_COLUMNS = ("doc_id", "text", "source")

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def private_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"


def make_struct(**fields: Column) -> Column:
    """Build a struct column from the given named fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def literal_array(values: Iterable[object], element_type: str) -> Column:
    """Build an array literal without a JVM call per element. Values must not contain commas."""
    strings = [str(value) for value in values]
    elements = split(lit(",".join(strings)), ",") if strings else array()
    return elements.cast(f"array<{element_type}>")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    with _SETTING_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
        conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            # A DataFrame captures this setting when it is created.
            df = df.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
    return checkpoint_reliably(df)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once per row."""
    temp_col = private_name("fields")
    df = df.withColumn(temp_col, prevent_inlining(struct_col))
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in field_names}).drop(
        temp_col
    )


def filter_preserving_columns(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows selected by ``filter_fn``, with only their original columns and values."""
    aliases = [
        name if name in _READ_COLUMNS else private_name("other")
        for name in docs.columns
    ]
    return filter_fn(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def with_row_number(df: DataFrame, name: str, *order_by: Column) -> DataFrame:
    """Add a zero-based global row number in the given order, avoiding a single-partition sort."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, _ROW_INDEX_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    local_index = col(name) % 2**_ROW_INDEX_BITS
    return sorted_df.withColumn(
        name, literal_array(offsets, "bigint")[partition_id] + local_index
    )


class Corpus:
    """Documents with a unique surrogate key, ``row``, that follows the order of ``doc_id``.

    Operators shuffle this key instead of the documents and join their results back on it. If
    ``doc_id`` is unique and non-null, it is used directly. Otherwise the table is sorted and
    numbered once.
    """

    def __init__(self, docs: DataFrame):
        self._number = private_name("row")
        if (
            docs.groupBy("doc_id")
            .count()
            .where("count > 1 OR doc_id IS NULL")
            .isEmpty()
        ):
            self._docs = docs
            self.row = col("doc_id").cast("bigint")
            return
        hash_col = private_name("content")
        input_order_col = private_name("arrival")
        tie_breakers = {
            hash_col: xxhash64(to_json(struct("*"))),
            input_order_col: monotonically_increasing_id(),
        }
        order_by = (asc_nulls_last("doc_id"), col(hash_col), col(input_order_col))
        docs = with_row_number(
            materialize(docs.withColumns(tie_breakers)), self._number, *order_by
        )
        self._docs, self.row = docs.drop(hash_col, input_order_col), col(self._number)

    def select(self, *columns: Column | str) -> DataFrame:
        """Select ``row`` and the given columns for every document."""
        return self._docs.select(self.row.alias("row"), *columns)

    def texts(self) -> DataFrame:
        """Select ``row`` and ``text`` for every document."""
        return self.select(text_or_empty().alias("text"))

    def texts_for(self, results: DataFrame, key: Column | None = None) -> DataFrame:
        """Return ``row``, ``doc_id``, ``text`` and the result columns for each matching document.

        The first column of ``results`` is joined to ``key``, which defaults to ``row``.
        """
        joined, result_col = self._joined(results, key, "inner")
        text = text_or_empty().alias("text")
        return joined.select(self.row.alias("row"), "doc_id", text, f"{result_col}.*")

    def annotated(
        self,
        results: DataFrame,
        build_fields: Callable[[Column], Column] = lambda result: result,
        key: Column | None = None,
    ) -> DataFrame:
        """Left-join ``results`` to the documents and add the columns derived by ``build_fields``.

        ``build_fields`` receives the result as a struct, or null for an unmatched document. The join
        key is the same as in :meth:`texts_for`, and there must be at most one result per document.
        """
        joined, result_col = self._joined(results, key, "left")
        return with_struct_fields(joined, build_fields(col(result_col))).drop(
            result_col, self._number
        )

    def _joined(
        self, results: DataFrame, key: Column | None, how: str
    ) -> tuple[DataFrame, str]:
        join_key = private_name("key")
        result_col = private_name("found")
        key_col, *value_cols = results.columns
        keyed_results = results.select(
            col(key_col).alias(join_key), struct(*value_cols).alias(result_col)
        )
        # Join keys are never null. The explicit filter gives inner and outer joins an identical
        # shuffle of the texts, so Spark reuses the exchange and writes it only once.
        docs = self._docs.withColumn(join_key, self.row if key is None else key).where(
            isnotnull(join_key)
        )
        return (
            skew_aware_join(docs, keyed_results, [join_key], how).drop(join_key),
            result_col,
        )
