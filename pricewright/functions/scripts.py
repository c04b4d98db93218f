"""Data extraction from a page's inline scripts. Scripts are parsed as text and never executed."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.columns import ColumnOrName
from pricewright.functions.markup import extract_scripts

_STRING_LITERAL = (
    r"""'(?:[^'\\\n]++|\\.)*+'|"(?:[^"\\\n]++|\\.)*+"|`(?:[^`\\]++|\\.)*+`"""
)
_COMMENT = r"(?<!\\)/(?:/[^\n]*+|\*.*?(?:\*/|\z))"
_REGEX_LITERAL = r"/(?![/*])(?:[^/\\\[\n]++|\\.|\[(?:[^\]\\\n]++|\\.)*+\])++/"
# A slash after a value is division. It starts a regex literal where an expression is expected
# (after an operator or keyword), or when the literal is followed by a RegExp method call.
_EXPRESSION_START = (
    r"(?:\A|[(\[{},;:?=!&|^~<>*%]|(?<![-+])[-+]"
    r"|(?<![\w$.])(?:return|typeof|case|in|of|else|do|void|yield|await)\b)"
    rf"(?:\s++|{_COMMENT})*+"
)
_REGEX_METHOD_LOOKAHEAD = r"(?=[a-z]*+\.(?:test|exec)\()"
_LIST_OF_LISTS = r"\[(?:[^\[\]{}]++|\[[^\[\]{}]*+\])*+\]"

# Parser states: the object whose direct properties are being searched.
_IN_OPTIONS, _IN_FIRST_SERIES, _NOWHERE = range(3)


def extract_chart_data(html: ColumnOrName, chart_id: str) -> Column:
    """Extract the first series' `data` from the first `.chart('<id>', {...})` call as JSON text.

    Comments, strings and regex literals may contain anything, and objects may nest to any depth.
    Returns null if the page has no such call or the series data is not an array literal.
    """
    call_pattern = rf"""\.chart\(\s*+['"]{re.escape(chart_id)}['"]"""
    args_pattern = rf"""(?s)\A(?:[^.'"`]++|{_STRING_LITERAL}|(?!{call_pattern}).)*+{call_pattern}(.*)"""

    def extract_call_tail(script: Column) -> Column:
        return F.regexp_extract(_strip_comments_and_regexes(script), args_pattern, 1)

    candidate_scripts = F.filter(
        extract_scripts(html), lambda script: script.contains(chart_id)
    )
    call_tail = F.get(
        F.array_remove(F.transform(candidate_scripts, extract_call_tail), ""), 0
    )
    options = F.regexp_extract(call_tail, r"(?s)\A\s*+,\s*+\{(.*)", 1)
    return F.regexp_replace(
        _extract_first_series_data(options), r"\A[^\[]++|,(?=\s*+\])", ""
    )


def _strip_comments_and_regexes(script: Column) -> Column:
    """Remove regex literals and comments, whose quotes and braces could be mistaken for code."""
    pattern = rf"({_EXPRESSION_START}){_REGEX_LITERAL}|{_REGEX_LITERAL}{_REGEX_METHOD_LOOKAHEAD}"
    code = F.regexp_replace(
        script, rf"(?s){pattern}|({_STRING_LITERAL}|{_COMMENT})", "$1$2"
    )
    return F.regexp_replace(code, rf"(?s)({_STRING_LITERAL})|{_COMMENT}", "$1")


def _extract_first_series_data(options: Column) -> Column:
    """Find the first series' data by scanning braces and `series`/`data` keys, tracking depth."""
    series_pattern = rf"{_object_key_pattern('series')}\[\s*+\{{"
    data_pattern = _object_key_pattern("data") + _LIST_OF_LISTS
    tokens = F.regexp_extract_all(
        options,
        F.lit(rf"(?s)({series_pattern}|{data_pattern}|[{{}}])|{_STRING_LITERAL}"),
        1,
    )

    def make_state(
        scope: Column | int, depth: Column | int, data: Column | None = None
    ) -> Column:
        fields = F.lit(scope), F.lit(depth), F.lit(data).cast("string")
        return F.struct(
            *(
                field.alias(name)
                for field, name in zip(fields, ("place", "depth", "data"))
            )
        )

    def update_state(acc: Column, token: Column) -> Column:
        scope = acc["place"]
        depth = acc["depth"]
        is_top_level = acc["depth"] == 0
        return (
            F.when(scope == _NOWHERE, acc)
            .when(is_top_level & (token == "}"), make_state(_NOWHERE, 0))
            .when(
                is_top_level & (scope == _IN_OPTIONS) & token.like("%_{"),
                make_state(_IN_FIRST_SERIES, 0),
            )
            .when(
                is_top_level & (scope == _IN_FIRST_SERIES) & token.like("%]"),
                make_state(_NOWHERE, 0, token),
            )
            .when(token.endswith("{"), make_state(scope, depth + 1))
            .when(token == "}", make_state(scope, depth - 1))
            .otherwise(acc)
        )

    return F.aggregate(tokens, make_state(_IN_OPTIONS, 0), update_state)["data"]


def _object_key_pattern(name: str) -> str:
    return rf"""(?:'{name}'|"{name}"|\b{name})\s*+:\s*+"""
