"""Regex-based extraction of elements, text and tables from HTML.

Repeated groups are possessive and closing tags are optional, so long pages cannot overflow the
stack and unclosed elements do not cause backtracking.
"""

import json
from collections.abc import Sequence
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.columns import ColumnOrName, drop_first, bind_once

# Tags that can nest inside themselves. Table elements instead end at their next sibling.
_NESTABLE_TAGS = ("div", "span")

_TAG_PART = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])"""
_TAG_END = rf"{_TAG_PART}*+>?"
_ANY_TAG = rf"<[/!?]?[A-Za-z]{_TAG_END}"
_HIDDEN_CONTENT = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)[\s>].*?(?:</\1\s*>|\z))"
_SCRIPT = r"(?is)<(?:!--.*?(?:-->|\z)|script(?=[\s>])[^>]*+>(.*?)(?:</script\s*>|\z))"
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_ENTITY = r"^&(?:#\d++|#[xX]\p{XDigit}++|\p{Alnum}++);?"
# Legacy entity names, which need no semicolon and may be followed directly by text.
_BARE_NAMES = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)
_BARE_ENTITY = f"^&(?:{'|'.join(_BARE_NAMES)})"

# HTML decodes the numeric references 128 to 159 as Windows-1252 characters.
_CP1252_CHARACTERS = "".join(
    bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160)
)

# Spark map lookups are linear scans, so put the most common entities first.
_COMMON_ENTITIES = ("nbsp;", "amp;", "lt;", "gt;", "quot;")
_NAMED_ENTITIES = json.dumps(
    {f"&{name}": html5[name] for name in (*_COMMON_ENTITIES, *html5)}
)


def strip_hidden_content(html: ColumnOrName) -> Column:
    """Remove comments, scripts and styles, whose content could be mistaken for markup."""
    return F.regexp_replace(html, _HIDDEN_CONTENT, "")


def extract_scripts(html: ColumnOrName) -> Column:
    """Return the source of each script that is not commented out, in document order."""
    return F.array_remove(F.regexp_extract_all(html, F.lit(_SCRIPT), 1), "")


def has_element(html: ColumnOrName, tag: str) -> Column:
    return F.rlike(html, F.lit(_tag_open_pattern(tag)))


def elements(html: ColumnOrName, tag: str, *classes: str) -> Column:
    """Return the inner HTML of each `tag` element that has all the given classes.

    An element's content ends no later than the start of the next matching element.
    """
    start_tag = _start_tag_pattern(tag, classes)
    if tag in _NESTABLE_TAGS:
        return F.transform(
            drop_first(F.split(html, start_tag)),
            lambda fragment: _content_before_end_tag(fragment, tag, 1),
        )
    return F.regexp_extract_all(
        html, F.lit(f"{start_tag}({_until_next_tag_pattern(tag)})"), 1
    )


def find_first_element(html: ColumnOrName, tag: str, *classes: str) -> Column:
    """Return the start tag and content of the first `tag` element with all `classes`, or null."""
    start_tag = _start_tag_pattern(tag, classes)
    if tag in _NESTABLE_TAGS:
        # Most elements do not nest the same tag, in which case the rest of the page can be skipped.
        fragment_pattern = f"(?s){start_tag}(?:{_until_next_tag_pattern(tag)}(?!{_tag_open_pattern(tag)})|.*)"
        return _content_before_end_tag(
            F.regexp_substr(html, F.lit(fragment_pattern)), tag, 0
        )
    return F.regexp_substr(html, F.lit(start_tag + _until_next_tag_pattern(tag)))


def get_attribute(element: ColumnOrName, name: str) -> Column:
    """Return an attribute value from the element's start tag, or an empty string if missing."""
    value_pattern = r"""["']?((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    return F.regexp_extract(
        element, f"^<{_attribute_prefix_pattern(name)}{value_pattern}", 1
    )


def element_texts(found: Column) -> Column:
    """Strip tags, decode entities and trim whitespace for each element in an array."""
    stripped = F.transform(found, _strip_tags)
    return F.transform(
        stripped, lambda text: F.btrim(_decode_entities(text), F.lit(_WHITESPACE))
    )


def element_text(element: Column) -> Column:
    return F.get(element_texts(F.array(element)), 0)


def table_grid(table: Column) -> Column:
    """Parse an HTML table into an array of rows, each an array of cell texts."""
    return F.transform(
        elements(table, "tr"), lambda row: element_texts(elements(row, "t[dh]"))
    )


def select_columns_by_header(grid: ColumnOrName, headers: Sequence[str]) -> Column:
    """Select the `headers` columns from a grid's data rows, with null for any missing cell."""
    indices = [
        (F.array_position(F.get(grid, 0), header) - 1).cast("int") for header in headers
    ]
    return F.transform(
        drop_first(grid), lambda row: F.array(*(F.get(row, i) for i in indices))
    )


def _tag_open_pattern(tag: str) -> str:
    return rf"<(?i:{tag})(?=[\s/>])"


def _attribute_prefix_pattern(name: str) -> str:
    assignment = rf"\s(?i:{name})\s*+=\s*+"
    return f"(?:(?!{assignment}){_TAG_PART})*+{assignment}"


def _class_lookahead_pattern(name: str) -> str:
    quoted = [rf"{quote}(?:[^{quote}]*\s)?{name}[\s{quote}]" for quote in "\"'"]
    return (
        rf"(?={_attribute_prefix_pattern('class')}(?:{'|'.join(quoted)}|{name}[\s>]))"
    )


def _start_tag_pattern(tag: str, classes: Sequence[str]) -> str:
    return f"{_tag_open_pattern(tag)}{''.join(map(_class_lookahead_pattern, classes))}{_TAG_END}"


def _until_next_tag_pattern(tag: str) -> str:
    """Build a regex that matches everything up to the next opening or closing `tag`."""
    return rf"(?:[^<]++|<(?!/?(?i:{tag})[\s/>]))*+"


def _content_before_end_tag(html: Column, tag: str, initial_depth: int) -> Column:
    """Return the HTML before the end tag that takes `tag` nesting from `initial_depth` to zero."""

    def update_state(acc: Column, part: Column) -> Column:
        opens, closes = (
            part.rlike(rf"^<{slash}(?i:{tag})[\s/>]").cast("int") for slash in ("", "/")
        )
        depth = acc["depth"] + opens - closes
        next_state = F.struct(depth.alias("depth"), (acc["parts"] + 1).alias("parts"))
        return F.when((acc["depth"] > 0) | (acc["parts"] == 0), next_state).otherwise(
            acc
        )

    def extract_content(parts: Column) -> Column:
        initial_state = F.struct(
            F.lit(initial_depth).alias("depth"), F.lit(0).alias("parts")
        )
        n_parts = F.aggregate(
            parts,
            initial_state,
            update_state,
            lambda acc: acc["parts"] - (acc["depth"] == 0).cast("int"),
        )
        return F.array_join(F.slice(parts, 1, n_parts), "")

    return bind_once(
        F.regexp_extract_all(html, F.lit(f"(?s).{_until_next_tag_pattern(tag)}"), 0),
        extract_content,
    )


def _strip_tags(html: Column) -> Column:
    return F.when(html.contains("<"), F.regexp_replace(html, _ANY_TAG, "")).otherwise(
        html
    )


def _decode_entities(text: Column) -> Column:
    decoded = F.array_join(
        F.transform(F.split(text, "(?=&)"), _decode_leading_entity), ""
    )
    return F.when(text.contains("&"), decoded).otherwise(text)


def _decode_leading_entity(piece: Column) -> Column:
    entity_map = F.from_json(F.lit(_NAMED_ENTITIES), "map<string,string>")
    full_match, legacy_match = (
        F.regexp_extract(piece, pattern, 0) for pattern in (_ENTITY, _BARE_ENTITY)
    )

    def decode(entity: Column) -> Column:
        character = F.when(
            entity.startswith("&#"), _decode_numeric_entity(entity)
        ).when(entity != "", F.try_element_at(entity_map, entity))
        return F.concat(character, F.substr(piece, F.length(entity) + 1))

    return F.coalesce(
        F.get(
            F.array_compact(F.transform(F.array(full_match, legacy_match), decode)), 0
        ),
        piece,
    )


def _decode_numeric_entity(entity: Column) -> Column:
    """Decode a numeric character reference, returning U+FFFD if invalid (e.g. over 7 digits)."""
    decimal = F.regexp_extract(entity, r"^&#0*+(\d{1,7});?\z", 1)
    hexadecimal = F.regexp_extract(entity, r"^&#[xX]0*+(\p{XDigit}{1,7});?\z", 1)

    def to_character(code_point: Column) -> Column:
        is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
        return (
            F.when(
                code_point.between(128, 159),
                F.substring(F.lit(_CP1252_CHARACTERS), code_point - 127, 1),
            )
            .when(
                is_valid, F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
            )
            .otherwise("\ufffd")
        )

    return bind_once(
        F.coalesce(F.conv(hexadecimal, 16, 10), decimal).try_cast("int"), to_character
    )
