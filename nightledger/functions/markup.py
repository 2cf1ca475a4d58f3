"""Column expressions for extracting non-nested tables from HTML.

Spark's ``xpath`` requires well-formed XML, so crawled pages are parsed with regular expressions
instead. Possessive quantifiers keep matching time linear on very long pages.
"""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    conv,
    decode,
    flatten,
    format_string,
    from_json,
    get,
    greatest,
    lit,
    regexp_replace,
    struct,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

from nightledger.functions.text import (
    ColumnOrName,
    extract_all_matches,
    as_column,
    extract_first_match,
    reusable,
)

_NAME_END = r"(?=[\s/>])"
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TAG = rf"</?[a-z]{_ATTRIBUTES}>"
_VOID_ELEMENTS = "area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr"

# Entities whose trailing semicolon is optional, longest first.
_ENTITIES_WITHOUT_SEMICOLON = "|".join(
    sorted((n for n in html5 if not n.endswith(";")), key=len, reverse=True)
)
_ENTITY_TABLE = json.dumps(
    {f"&{name}": text for name, text in html5.items()}, ensure_ascii=False
)


def _text_before_pattern(stop_pattern: str) -> str:
    """Build a regex matching text and complete tags up to ``stop_pattern`` or the end of input."""
    return rf"(?:[^<]++|(?!{stop_pattern})(?:{_TAG}|<))*+"


def _element_pattern(tag_name: str, stop_tags: str) -> str:
    """Build a regex for an element, capturing its content up to any of ``stop_tags`` in group 1."""
    content = _text_before_pattern(rf"</?(?:{stop_tags}){_NAME_END}")
    return rf"(?i)<{tag_name}{_NAME_END}{_ATTRIBUTES}>({content})"


def extract_html_tables(html: ColumnOrName) -> Column:
    """Extract the markup of each table on a page, excluding comments, scripts and styles."""
    visible = _text_before_pattern(rf"<!--|<(?:script|style){_NAME_END}")
    hidden = r"<!--.*?(?:-->|\z)|<(script|style).*?(?:</\2\s*>|\z)"
    cleaned_html = regexp_replace(html, rf"(?is)({visible})(?:{hidden}|\z)", "$1")
    return extract_all_matches(cleaned_html, _element_pattern("table", "table"), 0)


def extract_attribute(element: ColumnOrName, name: str) -> Column:
    """Extract an undecoded attribute from the opening tag of ``element``, or null if absent."""
    other_attribute = (
        rf"""(?!{name}[\s/>=])[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
    )
    value = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    pattern = rf"(?i)^<[^\s/>]++(?:[\s/]*+{other_attribute})*+[\s/]*+{name}(?:\s*+=\s*+{value})?"
    return extract_first_match(element, pattern)


def decode_entities(text: ColumnOrName, in_attribute: bool = False) -> Column:
    """Decode named and numeric HTML entities.

    In an attribute, a named entity without a semicolon is not decoded if followed by ``=`` or an
    alphanumeric character. This preserves URL query parameters such as ``&copy=1``.
    """
    text = as_column(text)
    legacy_pattern = f"(?:{_ENTITIES_WITHOUT_SEMICOLON})" + (
        "(?![=a-zA-Z0-9])" if in_attribute else ""
    )
    tokens = extract_all_matches(
        text, rf"[^&]++|&(?:#\d++;?|#[xX]\p{{XDigit}}++;?|\w++;|{legacy_pattern})?", 0
    )
    entity_map = from_json(lit(_ENTITY_TABLE), "map<string,string>")

    def decode_token(token: Column) -> Column:
        return (
            when(~token.startswith("&"), token)
            .when(token.startswith("&#"), _decode_numeric_entity(token))
            .otherwise(coalesce(try_element_at(entity_map, token), token))
        )

    return when(
        text.contains("&"), array_join(transform(tokens, decode_token), "")
    ).otherwise(text)


def _decode_numeric_entity(entity: Column) -> Column:
    """Decode an entity like ``&#233;`` or ``&#xE9;``, using the replacement character if invalid."""
    code_point = coalesce(
        extract_first_match(entity, r"^&#0*(\d{1,7});?\z"),
        conv(extract_first_match(entity, r"^&#[xX]0*(\p{XDigit}{1,6});?\z"), 16, 10),
    ).cast("int")
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    character = decode(unhex(format_string("0000FEFF%08X", code_point)), "UTF-32")
    # HTML maps control codes 128 to 159 to the corresponding Windows-1252 characters.
    control_chars = "".join(map(chr, range(128, 160)))
    cp1252_chars = "".join(
        c.encode("latin-1").decode("cp1252", "ignore") or c for c in control_chars
    )
    character = translate(character, control_chars, cp1252_chars)
    return when(is_valid, character).otherwise("\N{REPLACEMENT CHARACTER}")


def _extract_first_text(content: Column) -> Column:
    """Extract the first text node at any depth, without trimming or decoding it."""
    return extract_first_match(content, rf"(?i)^(?:{_TAG})*+((?:[^<]++|<(?![a-z/]))++)")


def _find_first_child_link(content: Column) -> Column:
    """Return markup starting at the first ``<a>`` tag that is not nested in another element."""
    link_pattern = rf"(?i)^<a{_NAME_END}"
    void_tag_pattern = rf"(?i)^<(?:{_VOID_ELEMENTS}){_NAME_END}|/>\z"

    def visit_tag(state: Column, tag: Column) -> Column:
        depth_delta = (
            when(tag.startswith("</"), -1)
            .when(tag.rlike(void_tag_pattern), 0)
            .otherwise(1)
        )
        link = when((state["depth"] == 0) & tag.rlike(link_pattern), tag)
        return struct(
            greatest(state["depth"] + depth_delta, lit(0)).alias("depth"),
            coalesce(state["link"], link).alias("link"),
        )

    initial_state = struct(
        lit(0).alias("depth"), lit(None).cast("string").alias("link")
    )
    final_state = aggregate(
        extract_all_matches(content, f"(?i){_TAG}", 0), initial_state, visit_tag
    )
    return when(content.rlike(link_pattern), content).otherwise(final_state["link"])


@reusable
def table_cells(table: ColumnOrName) -> Column:
    """Parse the body rows of a download table into ``array<struct<date_text, url, file>>``.

    ``date_text`` is the first text node of the first cell. ``url`` and ``file`` are the link target
    and first text node of the third cell. Missing fields are null.
    """
    bodies = extract_all_matches(table, _element_pattern("tbody", "tbody|thead|tfoot"))
    rows = flatten(
        transform(
            bodies, lambda body: extract_all_matches(body, _element_pattern("tr", "tr"))
        )
    )
    cells = transform(
        rows, lambda row: extract_all_matches(row, _element_pattern("td", "td|th"))
    )
    encoded_rows = transform(
        cells,
        lambda row: struct(
            _extract_first_text(get(row, 0)).alias("date_text"),
            extract_attribute(_find_first_child_link(get(row, 2)), "href").alias("url"),
            _extract_first_text(get(row, 2)).alias("file"),
        ),
    )
    return transform(
        encoded_rows,
        lambda row: struct(
            decode_entities(row["date_text"]).alias("date_text"),
            decode_entities(row["url"], in_attribute=True).alias("url"),
            decode_entities(row["file"]).alias("file"),
        ),
    )
