"""Lexical and context features of secret candidates, as Spark SQL expressions."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.llm.secret_candidates import CREDENTIAL_SUFFIXES, PASSWORD_SUFFIXES

# Common words in English and source code. Random strings contain few of them.
DICTIONARY = tuple("""
    access account address admin api app application archive asset auth backup base batch bucket
    buffer build cache change check class client cloud cluster code column common component config
    connection content context control core count create data date debug default delete demo deploy
    dev docs document download dummy email enable engine enter env error event example factory fake
    false feature field file filter final folder format function get global goes group handler
    header here home host image index info input insert instance item java json key level lib linux
    list load local log login main manager max message method min model module name network new node
    none null number object old option order output package page param pass password path
    placeholder port price private process prod product project public python query read record
    redacted region release replace report request resource response result sample secret server
    service session set setting size source src stage start state static status storage store stream
    string system table target temp template test text the this time todo token true type update
    upload url user util value version view window word worker your
    """.split())

# Prefixes of well-known service credentials, JWTs and private keys.
_ISSUER_PREFIX = (
    r"^(?:A[KS]IA|AIza|gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[rs]k[-_]|hf_|npm_|pypi-|SG\.|eyJ"
    r"|-----BEGIN )"
)
# Keywords that indicate a credential, and keywords that indicate a similar-looking public value.
_CREDENTIAL_WORDS = (
    r"secret|token|passw(?:or)?d|passphrase|_pass|pwd|key|bearer|credential|auth"
)
_PUBLIC_WORDS = (
    r"sha\d*|md5|hash|checksum|digest|commit|revision|etag|fingerprint|uuid|id|version|public|order"
    r"|ssh-\w+"
)
# Non-secret values that follow a credential name in code and forms, and stop words found in prose.
_KEYWORDS = (
    r"(?i)^(?:any|bool|boolean|bytes|changeme|empty|false|hidden|int|nil|no|none|null|off|on"
    r"|optional|pw|pwd|required|str|string|text|true|undefined|unset|varchar|yes)\b[^a-z]*$"
)
_PROSE_WORDS = (
    r"(?i)(?<!\S)(?:a|and|are|at|be|enter|for|has|if|in|invalid|is|must|new|not|of|or|please|the|to"
    r"|was|you|your)(?!\S)"
)
# Prefixes and suffixes of placeholders, variables and function calls.
_PLACEHOLDER = r"^(?:[<{\[]|\$[({]|\$[A-Za-z_]+$|%[(s]|[a-zA-Z_.]+[(\[])|[>}\])]$"
# Commands up to the option that takes a password.
_LOGIN_COMMAND = (
    r"(?:(?:mysql|mariadb)[^\n]* -p|(?:sshpass|login|mongo)[^\n]* -p ?|redis-cli[^\n]* -a "
    r"""|(?:curl|wget|http)[^\n]* (?:-u|--user)[ =]*["']?[^\s:]+:)["']?\z"""
)
# Separator between a name and its value: an optional linking word, punctuation and whitespace.
_NAME_VALUE_SEPARATOR = (
    r"(?:\W++(?:is|value|str|string|basic))?(?:\s*+[^\w\s]){0,6}\s*+\z"
)
# Path fragments that suggest dummy values, and fragments that suggest real configuration.
_SAMPLE_PATHS = (
    r"(?i)test|spec|fixture|mock|example|sample|docs?/|readme|\.md$|lock|\.sum$"
)
_CONFIG_PATHS = (
    r"(?i)\.env|config|setting|secret|credential|deploy|\.(?:ya?ml|ini|toml|tf|pem)$"
)


def features(finding: Column, dictionary: Sequence[str]) -> dict[str, Column]:
    """Build numeric feature columns from a struct of `candidate`, `before`, `after` and `path`."""
    candidate, before, after, path = (
        F.coalesce(finding[name], F.lit(""))
        for name in ("candidate", "before", "after", "path")
    )
    length = F.greatest(F.length(candidate), F.lit(1))
    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(candidate, F.lit(pattern)) / length

    def char_fraction(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(candidate, pattern, "")) / length

    feature_cols = {
        "length": length,
        "class_transitions": match_rate(r"[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        "repeat_transitions": match_rate(r"(?s)(.)(?=\1)"),
        "digits": char_fraction("[0-9]+"),
        "capitals": char_fraction("[A-Z]+"),
        "separators": char_fraction(r"[-_./:]+"),
        "symbols": char_fraction(r"[!#$%&*+?@^~]+"),
        "spaces": char_fraction(" +"),
        "dictionary_coverage": char_fraction(f"(?i){dictionary_pattern}"),
        "issuer_prefix": candidate.rlike(_ISSUER_PREFIX),
        "template": candidate.rlike(_PLACEHOLDER),
        "wording": candidate.rlike(_KEYWORDS) | candidate.rlike(_PROSE_WORDS),
        "sample_path": path.rlike(_SAMPLE_PATHS),
        "settings_path": path.rlike(_CONFIG_PATHS),
        "credential_name": before.rlike(
            rf"(?i)(?:{_CREDENTIAL_WORDS})\w*{_NAME_VALUE_SEPARATOR}"
        ),
        "credential_ending": before.rlike(
            rf"(?i)(?:{CREDENTIAL_SUFFIXES})\d*{_NAME_VALUE_SEPARATOR}"
        ),
        "password_ending": before.rlike(
            rf"(?i)(?:{PASSWORD_SUFFIXES})\d*{_NAME_VALUE_SEPARATOR}"
        ),
        "public_name": before.rlike(
            rf"(?i)(?<![a-z])(?:{_PUBLIC_WORDS})(?:.?key)?{_NAME_VALUE_SEPARATOR}"
        ),
        "assigned": before.rlike(r"""[=:]\s*["']?\z"""),
        "literal": before.rlike(r"""(?:["'`>]|[A-Z]=)\z"""),
        "login": before.rlike(r"://[^\s:/]*:\z") & after.startswith("@")
        | before.rlike(_LOGIN_COMMAND),
        "called_an_example": after.rlike(
            r"(?i)^[^\n]*(?:example|dummy|fake|placeholder)"
        ),
    }
    return {name: value.cast("double") for name, value in feature_cols.items()}
