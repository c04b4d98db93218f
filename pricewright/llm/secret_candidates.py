"""Extraction of candidate credentials from text with a single regular expression.

Any value that follows a credential name is a candidate, whatever its length and characters. Context
determines where it ends: at the closing quote or tag, the next parameter, or the end of the line.
Other values must look like a secret. Quantifiers are possessive, so matching takes linear time.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import evaluate_once

# Name suffixes that unambiguously indicate a credential, unlike `key` in `keyCode` or `sort_key`.
PASSWORD_SUFFIXES = (
    r"passw(?:or)?d|passphrase|(?<![a-z])pass|(?-i:Pass)|pwd|identified by"
)
CREDENTIAL_SUFFIXES = (
    rf"{PASSWORD_SUFFIXES}|secret|token|bearer|(?:api|access|private|secret).?key"
)


def _name_pattern(suffixes: str) -> str:
    return rf"(?<![\w.-])[\w.-]++(?<=(?i:{suffixes})\d?)"


_CREDENTIAL_NAME = _name_pattern(CREDENTIAL_SUFFIXES)
_ASSIGNMENT = (
    r"""\\?["']?\]?(?::[ \t]*+\w++(?=[ \t]++=))?[ \t]*+(?::=|=>|=(?!=)|:(?!:))"""
)
_AUTH_SCHEME = r"(?:(?i:bearer|basic|token) ++)?"
_CLI_OPTION = rf"(?<!\S)(?:(?=-){_CREDENTIAL_NAME}[ \t]++(?!-)|-[pa](?: ++(?!-))?)"
_SQL_PASSWORD_LOOKBEHIND = r"(?<=IDENTIFIED BY | PASSWORD )"
_LOGIN_PREFIX = r"""(?<!\S)(?:-u|--user)[ =]*+["']?[^\s:]++:"""

_QUOTED_VALUE = "|".join(
    (
        r'(?<=\\")(?:[^"\\\r\n]++|\\[^"\r\n])++',
        *(rf"(?<={q})(?<!\\{q})(?:[^{q}\\\r\n]++|\\.)++" for q in "\"'`"),
    )
)
# An unquoted value runs up to whitespace. It excludes trailing list, string or call delimiters and
# any further connection string settings. Calls with a string argument do not match.
_CLOSING_DELIMITERS = r"""[,;"'`)\]}]"""
_UNQUOTED_VALUE = (
    r"""(?!["'`]|\\"|[\w.]*+[(\[{]++["'])"""
    rf"""(?:[^\s,;"'`)\]}}]++|(?!;[\w ]++=|{_CLOSING_DELIMITERS}*+(?<=["'],["'])){_CLOSING_DELIMITERS}++(?=\S))++"""
)
_HAS_DIGIT = r"(?=[^\s\d]{0,64}+\d)"

_PEM_LABEL = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_PEM_HEADERS = r"(?:\r?\n[\w-]++: (?:(?!-----).)*+)*+"
_PEM_BODY_AND_FOOTER = rf"[\w+/=\s\\]*+-----END {_PEM_LABEL}"
_PEM_LINE = (
    r"""(?:\s|\\[rn])++(?:[A-Za-z0-9+/=]{20,}+|[A-Za-z0-9+/=]++(?![^\r\n\\"']))"""
)

# (prefix, value) pattern pairs in order of precedence.
_PREFIX_VALUE_PATTERNS = (
    # a PEM private key block, possibly truncated
    (
        "",
        rf"-----BEGIN {_PEM_LABEL}{_PEM_HEADERS}(?:{_PEM_BODY_AND_FOOTER}|(?:{_PEM_LINE})++)",
    ),
    # a named value in quotes, tags, a URL query parameter or a connection string
    (
        rf"""(?:{_CREDENTIAL_NAME}{_ASSIGNMENT}\s*+[bru]?|(?<=\(["']){_CREDENTIAL_NAME}["'],\s*+|{_CLI_OPTION}|{_SQL_PASSWORD_LOOKBEHIND})"""
        rf"""(?:"{{3}}|'{{3}}|\\?["'`]){_AUTH_SCHEME}""",
        _QUOTED_VALUE,
    ),
    (rf"(?<=<){_CREDENTIAL_NAME}>", r"[^<\r\n]++(?=</)"),
    (rf"(?<=[?&]){_CREDENTIAL_NAME}=", r"""[^\s&#"'<>]++"""),
    (rf"(?<=;){_CREDENTIAL_NAME}=", r"""[^;\r\n"']++(?=;)"""),
    # a config file password that runs to the end of the line or to a comment
    (
        rf"(?<![^\n])[ \t]*+{_name_pattern(PASSWORD_SUFFIXES)}[ \t]*+[=:][ \t]++",
        rf"{_UNQUOTED_VALUE}(?:[ \t]++(?![#;]|//|[\w.-]*+[ \t]*+[=:]){_UNQUOTED_VALUE})*+",
    ),
    # any other named value, or a password in a command or URL
    (
        rf"{_CREDENTIAL_NAME}{_ASSIGNMENT}[ \t]*+{_AUTH_SCHEME}|{_CLI_OPTION}|{_LOGIN_PREFIX}",
        _UNQUOTED_VALUE,
    ),
    (
        r"(?<=://)[^\s:/]*+:",
        r"""(?!\d++/)(?:[^\s"'<>@:]++|:(?!//)|@(?=[^\s@/]*+@))++(?=@)""",
    ),
    # a value with a digit that follows a credential keyword in prose
    (
        rf"(?<=[ \t])(?<=(?i:{CREDENTIAL_SUFFIXES})(?: is)?.)[ \t]*+",
        _HAS_DIGIT + _UNQUOTED_VALUE,
    ),
    # without a credential name: an assigned value in quotes, or one with a digit in quotes or tags
    (r"""(?<=[=:]|=>)\s*+["'`]""", r"""[^\s"'`]{6,}+(?=["'`])"""),
    ("", rf"""(?<=["'`>]){_HAS_DIGIT}[^\s"'`<>=:\\]{{8,}}+(?=["'`]|</)"""),
    ("", r"(?<=:)[^\s:@/]{6,}+(?=@)"),
    # an unquoted assigned value, or any long token with a digit or capital past its first character
    (
        rf"(?<==)[ \t]*+|(?<=:)[ \t]++|(?<= is ){_HAS_DIGIT}",
        rf"""(?!{_CREDENTIAL_NAME}=)[^\s"'`=,;&]{{8,}}+={{0,2}}""",
    ),
    (
        "",
        r"(?<![_+/-])(?=[\w+/-]{16})(?=[\w+/-]+?[A-Z0-9])[\w+/-]++(?:\.[\w+/-]{8,}+)*+={0,2}",
    ),
)

# Group 1 captures the prefix. Each prefix ends in an empty group that its value backreferences.
# A match cannot start mid-word or on a plain prose word, which quickly rules out most positions.
# Whole URLs are excluded as values, since they would hide an embedded password or token.
_PREFIX_ALTERNATIVES = "|".join(
    f"(?:{prefix})()" for prefix, _ in _PREFIX_VALUE_PATTERNS
)
_VALUE_ALTERNATIVES = "|".join(
    rf"\{group}(?:{value})"
    for group, (_, value) in enumerate(_PREFIX_VALUE_PATTERNS, 2)
)
_CANDIDATE_PATTERN = (
    rf"(?<!\p{{Alnum}})(?!\p{{L}}{{1,15}}+[,.]?\s\p{{L}})"
    rf"({_PREFIX_ALTERNATIVES})(?![a-z]{{2,12}}+://)(?:{_VALUE_ALTERNATIVES})"
)


def with_candidates(df: DataFrame) -> DataFrame:
    """Split `text` into its `candidates` and the `gaps` before, between and after them."""
    text = F.coalesce("text", F.lit(""))
    has_matches = F.size("matches") > 0
    prefixes = F.when(
        has_matches, F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 1)
    )
    unmatched_parts = F.when(has_matches, F.split(text, _CANDIDATE_PATTERN))
    gaps = F.zip_with(
        unmatched_parts, "leads", lambda gap, prefix: F.concat_ws("", gap, prefix)
    )
    values = F.zip_with(
        "matches", "leads", lambda match, prefix: F.substr(match, F.length(prefix) + 1)
    )
    return (
        df.withColumn(
            "matches",
            evaluate_once(F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 0)),
        )
        .withColumn("leads", evaluate_once(prefixes.otherwise(F.col("matches"))))
        .withColumn("candidates", evaluate_once(values))
        .withColumn("gaps", evaluate_once(F.coalesce(gaps, F.array("text"))))
    )
