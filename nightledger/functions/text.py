"""Text helpers shared by the other expressions."""

from collections.abc import Callable, Iterable
from functools import cache, wraps

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    when,
)

ColumnOrName = Column | str

# Matches one Unicode whitespace character, including the no-break space.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# Missing-value markers in the published CSV files. A marker must match the entire cell.
MISSING_TOKENS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def reusable(func: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder when it is called with column names rather than Columns.

    Each step of building an expression makes several JVM calls, a significant overhead for small
    batches.
    """
    cached_func = cache(func)

    @wraps(func)
    def wrapper(*args, **kwargs) -> Column:
        has_columns = any(
            isinstance(value, Column) for value in (*args, *kwargs.values())
        )
        return (func if has_columns else cached_func)(*args, **kwargs)

    return wrapper


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_in_values(name: str, values: Iterable[object], data_type: str) -> Column:
    """Build an ``IN`` predicate that scales to thousands of ``values``. Nulls never match.

    ``Column.isin`` would call the JVM once per value. Values are hex-encoded to avoid escaping.
    """
    hex_values = (str(value).encode().hex() for value in values if value is not None)
    literals = ", ".join(
        f"CAST(string(X'{hex_value}') AS {data_type})" for hex_value in hex_values
    )
    return expr(f"{quoted(name)} IN ({literals})") if literals else lit(False)


def extract_all_matches(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from every match of ``pattern`` into an array."""
    return regexp_extract_all(text, lit(pattern), group)


def extract_first_match(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match of ``pattern``.

    Returns null rather than an empty string if there is no match.
    """
    return get(extract_all_matches(text, pattern, group), 0)


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return regexp_replace(
        text,
        rf"^{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


@reusable
def has_value(cell: ColumnOrName) -> Column:
    """Return whether a cell is neither null nor a missing-value marker. Never returns null."""
    cell = as_column(cell)
    return cell.isNotNull() & ~cell.isin(*MISSING_TOKENS)


def missing_to_null(cell: ColumnOrName) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return when(has_value(cell), as_column(cell))
