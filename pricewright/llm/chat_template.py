"""A chat template that round-trips losslessly, implemented as Spark SQL expressions.

<s><|role|>user<|text|>Hello<|end|><|role|>assistant<|text|>Hi<|end|></s>
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

BEGIN, FINISH = "<s>", "</s>"
ROLE = "<|role|>"
TEXT = "<|text|>"
END = "<|end|>"

# Strings that must be escaped in text: the prefixes of this template's special tokens, and the
# instruction markers that other templates' tokenizers treat as special tokens.
_CONTROL_STRINGS = ("<|", BEGIN, FINISH, "[INST]", "[/INST]")


def escape_text(text: Column) -> Column:
    """Insert a backslash after each backslash and after each control string's first character."""
    prefix_patterns = (
        f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in _CONTROL_STRINGS
    )
    return F.regexp_replace(text, "|".join([r"\\", *prefix_patterns]), r"$0\\")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def turn_header(role: Column) -> Column:
    return F.concat(F.lit(ROLE), escape_text(role), F.lit(TEXT))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted window into the original, unescaped `role` and `text` of each turn."""

    def parse_turn(part: Column) -> Column:
        role = F.substring_index(part, TEXT, 1)
        text = F.substring_index(F.substring_index(part, TEXT, -1), END, 1)
        return F.struct(
            unescape_text(role).alias("role"), unescape_text(text).alias("text")
        )

    parts = F.filter(F.split(formatted, re.escape(ROLE)), lambda _, index: index > 0)
    return F.transform(parts, parse_turn)


def extract_masked_texts(formatted: Column, spans: Column) -> Column:
    """Return the original, unescaped text covered by each loss mask span."""
    return F.transform(
        spans,
        lambda span: unescape_text(formatted.substr(span["start"] + 1, span["length"])),
    )
