"""Synthetic labelled findings to train the secret filter until a team has reviewed its own.

No value is a real credential: each is a template below filled in with hashes of the row number.
"""

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.secret_features import DICTIONARY

# Value templates. For example, `{hex:40}` expands to 40 random hexadecimal digits; see
# `_random_strings_by_alphabet`.
_PROVIDER_TOKENS = (
    "AKIA{upper:16}",
    "ASIA{upper:16}",
    "AIza{mixed:35}",
    "ghp_{mixed:36}",
    "github_pat_{mixed:70}",
    "glpat-{mixed:20}",
    "xoxb-{digits:12}-{mixed:24}",
    "sk_live_{mixed:24}",
    "sk-{mixed:48}",
    "hf_{mixed:34}",
    "eyJ{mixed:17}.eyJ{upper:30}.{base64:43}",
)
_PRIVATE_KEYS = tuple(
    f"-----BEGIN {key_type}PRIVATE KEY-----\n{body}\n-----END {key_type}PRIVATE KEY-----"
    for key_type in ("", "RSA ", "EC ", "OPENSSH ")
    for body in ("{base64:22}==", "{base64:64}", "{base64:64}\n{mixed:64}\n" * 6)
) + ("-----BEGIN RSA PRIVATE KEY-----\n{base64:64}\n{mixed:30}",)
_RANDOM_TOKENS = (
    "{hex:16}",
    "{hex:32}",
    "{hex:40}",
    "{hex:64}",
    "{HEX:32}",
    "{HEX:40}",
    "{mixed:20}",
    "{mixed:32}",
    "{upper:24}",
    "{base64:40}",
    "{base64:43}=",
    "{base64:86}==",
    "{hex:8}-{digits:4}-4{hex:3}-a{digits:3}-{hex:12}",
)
_GENERATED_PASSWORDS = (
    "{mixed:8}",
    "{mixed:10}!",
    "{mixed:5}#{digits:3}",
    "{lower:7}{digits:3}",
    "{mixed:14}",
)
_HUMAN_PASSWORDS = (
    "{lower:6}{digits:1}",
    "{lower:3}{digits:2}",
    "{lower:2}{upper:1}{digits:1}${lower:1}",
    "{mixed:3}!",
    "{word}{digits:3}",
    "{mixed:3}{word}!",
    "{lower:7}-{lower:3}-{digits:2}",
    "{WORD:1}{lower:5}{digits:4}!",
    "{mixed:8}&{base64:8}",
    "{mixed:4}/{upper:3}@{lower:4}",
    "{mixed:5},{upper:2};{lower:3}={digits:2}",
)
_PASSPHRASES = ("{lower:7} {word} {mixed:5}", "{lower:6} {lower:4} {lower:7} {lower:5}")
_PLAIN_WORDS = ("{lower:9}", "{lower:6}", "{lower:4}", "{digits:6}")
_IDENTIFIERS = (
    "{lower:4}{digits:1}_{word}_{lower:2}",
    "{lower:5}{digits:1}_{lower:3}{digits:3}",
    "{upper:1}{lower:5}{digits:4}",
    "{upper:2}{lower:5}{WORD:1}{other}",
    "{WORD:1}{lower:4}{OTHER:1}{lower:3}",
    "{digits:4}-{hex:4}",
)
_PLACEHOLDERS = (
    "your_{word}_{other}_here",
    "<{word}-{other}>",
    "${{WORD}_{OTHER}}",
    "${WORD}_{OTHER}",
    "xxxxxxxxxxxxxxxxxxxx",
    "ghp_xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx0",
    "sk-your-{word}-{other}-here-1",
    "00000000000000000000000000000000",
    "********",
    "{word}{other}",
    "{word}.{other}",
    "{word}.{other}({lower:5})",
    "os.{lower:7}[",
    "{word}_{other}_v{digits:1}_{word}",
    "{WORD}_{OTHER}_{digits:4}",
    "/{word}/{other}/{digits:4}/{word}",
    "https://{word}.example.com/{other}",
    "{word}-{other}-{digits:1}.{digits:2}.0",
    "20{digits:2}-01-15T09:30:00Z",
    "{digits:8}",
    "{digits:16}",
    "{digits:4}-{digits:4}-{digits:4}-{digits:4}",
    "{word}",
    "{word}({lower:4}",
    "${lower:4}",
    "***",
    "...",
    "0",
)
_KEYWORDS_AND_MESSAGES = (
    *"true False null None str string required".split(),
    "Enter your {lower:8}",
    "{lower:5} must be at least {digits:1} {lower:9}",
    "{lower:7} for {lower:3} {lower:5}",
)

# Context templates, where `@@` marks the position of the value.
_CREDENTIAL_CONTEXTS = (
    '{lower:6} {lower:3} token = "@@" {lower:5}',
    '{word}_secret = "@@"\n',
    "password: @@\n{other}: 1",
    '"api_key": "@@",',
    "export {WORD}_TOKEN=@@\n",
    "{word}Password = '@@';",
    "Authorization: Bearer @@\n",
    "?{word}=1&access_token=@@&{other}=2",
    "the {word} password is @@ and",
    "<{word}Secret>@@</{word}Secret>",
    "{word} --{other}-token @@ --{lower:5}",
    "{word}('{OTHER}_PASSWORD', '@@')",
    "postgres://{word}:@@@{other}.example.com",
)
_PASSWORD_LITERAL_CONTEXTS = (
    'password: "@@"\n',
    "{word}_passphrase = '@@'\n",
    "{WORD}_PASSWORD=@@\n",
    '"pwd": "@@",',
)
_PASSWORD_CONTEXTS = (
    "password=@@\n",
    "{word}.passwd = @@\n",
    "password: @@\n",
    "{word} --password @@ ",
)
_LOGIN_CONTEXTS = (
    "curl -u {word}:@@ https://",
    "mysql -u {word} -p@@ {other}",
    "sshpass -p '@@' ssh",
    "amqp://{word}:@@@{other}.example.com",
)
_CLI_OPTION_CONTEXTS = (
    "{word} -p@@ {other}",
    "{word} -p @@\n",
    "{word} run -u {digits:4}:@@ ",
    "ls -a@@\n",
)
_AMBIGUOUS_CONTEXTS = (
    'key = "@@"\n',
    "<key>@@</key>",
    "the {word} key is @@ and",
    'key_{word} = "@@"',
    "password_{word}_{lower:4}: @@\n",
    "auth{lower:3}: @@\n",
)
_PUBLIC_CONTEXTS = (
    "commit @@\n",
    'sha256 = "@@"\n',
    '"checksum": "@@",',
    "{word}_id=@@&{other}=1",
    'public_key = "@@"',
    "ETag: @@\n",
)
_PROSE_CONTEXTS = (
    "{lower:6} {lower:3} @@ {lower:5}",
    "{lower:4}.\n@@, {lower:2}",
    "@@",
    'name = "@@"\n',
)

_PATHS = (
    "",
    "{word}{digits:2}",
    "src/{word}/{other}.py",
    "{word}/.env",
    "deploy/{word}.yaml",
    "docs/{word}.md",
)

# (values, contexts, paths, is_secret) tuples. Repeating a template increases its sampling weight.
_CASES = (
    (
        _PROVIDER_TOKENS,
        _CREDENTIAL_CONTEXTS + _PUBLIC_CONTEXTS + _PROSE_CONTEXTS * 3,
        _PATHS,
        True,
    ),
    (
        _PROVIDER_TOKENS + _PRIVATE_KEYS,
        _CREDENTIAL_CONTEXTS + _PROSE_CONTEXTS * 3,
        _PATHS,
        True,
    ),
    (_RANDOM_TOKENS, _CREDENTIAL_CONTEXTS + _AMBIGUOUS_CONTEXTS * 2, _PATHS, True),
    (_RANDOM_TOKENS + _GENERATED_PASSWORDS * 3, _CREDENTIAL_CONTEXTS, _PATHS, True),
    (_HUMAN_PASSWORDS, _CREDENTIAL_CONTEXTS + _PASSWORD_CONTEXTS * 3, _PATHS, True),
    (
        _HUMAN_PASSWORDS + _PASSPHRASES * 4,
        _PASSWORD_LITERAL_CONTEXTS + _PASSWORD_CONTEXTS,
        _PATHS,
        True,
    ),
    (
        _HUMAN_PASSWORDS + _PLAIN_WORDS * 2,
        _PASSWORD_LITERAL_CONTEXTS + _LOGIN_CONTEXTS,
        _PATHS,
        True,
    ),
    (_RANDOM_TOKENS + _GENERATED_PASSWORDS * 2, _LOGIN_CONTEXTS, _PATHS, True),
    (
        _KEYWORDS_AND_MESSAGES + _PLACEHOLDERS[:6],
        _PASSWORD_LITERAL_CONTEXTS + _PASSWORD_CONTEXTS + _LOGIN_CONTEXTS,
        _PATHS,
        False,
    ),
    (
        _PLAIN_WORDS * 2 + _KEYWORDS_AND_MESSAGES,
        _PASSWORD_CONTEXTS + _AMBIGUOUS_CONTEXTS + _CREDENTIAL_CONTEXTS[:2],
        _PATHS,
        False,
    ),
    (
        _HUMAN_PASSWORDS + _PLAIN_WORDS + _IDENTIFIERS,
        _CLI_OPTION_CONTEXTS + _PROSE_CONTEXTS,
        _PATHS,
        False,
    ),
    (
        _RANDOM_TOKENS + _GENERATED_PASSWORDS,
        _PUBLIC_CONTEXTS + _PROSE_CONTEXTS,
        _PATHS + ("{word}.lock",),
        False,
    ),
    (_IDENTIFIERS * 3 + _PLACEHOLDERS, _AMBIGUOUS_CONTEXTS, _PATHS, False),
    (_PLACEHOLDERS, _CREDENTIAL_CONTEXTS, _PATHS + ("tests/{word}.py",), False),
    (
        _PLACEHOLDERS,
        _CREDENTIAL_CONTEXTS + _PUBLIC_CONTEXTS + _PROSE_CONTEXTS * 2,
        _PATHS,
        False,
    ),
    (
        _RANDOM_TOKENS + _GENERATED_PASSWORDS,
        ('token = "@@"  # dummy',),
        ("tests/fixtures/{word}.py",),
        False,
    ),
)


def generate_synthetic_findings(
    spark: SparkSession, rows_per_case: int = 600
) -> DataFrame:
    """Generate deterministic rows of `candidate`, `before`, `after`, `path` and `is_secret`."""
    df = spark.range(rows_per_case * len(_CASES), numPartitions=1)
    random_strings = _random_strings_by_alphabet()
    df = df.select("id", F.array(*random_strings.values()).alias("fillers"))
    case_index = (F.col("id") % len(_CASES)).cast("int")
    values, contexts, paths, labels = zip(*_CASES)

    def sample_from_templates(
        template_groups: Sequence[Sequence[str]], salt: str
    ) -> Column:
        formats = [
            [_to_printf_format(template, list(random_strings)) for template in group]
            for group in template_groups
        ]
        choices = F.from_json(F.lit(json.dumps(formats)), "array<array<string>>")[
            case_index
        ]
        format_args = (F.col("fillers")[i] for i in range(len(random_strings)))
        return F.printf(_pick_by_hash(choices, salt), *format_args)

    context_parts = F.split(sample_from_templates(contexts, "surroundings"), "@@", 2)
    return df.select(
        sample_from_templates(values, "value").alias("candidate"),
        context_parts[0].alias("before"),
        context_parts[1].alias("after"),
        sample_from_templates(paths, "path").alias("path"),
        F.lit(list(labels))[case_index].alias("is_secret"),
    )


def _random_strings_by_alphabet() -> dict[str, Column]:
    def hex_digest(salt: str) -> Column:
        return F.sha2(F.concat(F.lit(salt), F.col("id").cast("string")), 512)

    def base64_digest(salt: str, excluded_chars: str) -> Column:
        return F.regexp_replace(
            F.base64(F.unhex(hex_digest(salt))), rf"[\s={excluded_chars}]", ""
        )

    dictionary = F.split(F.lit(" ".join(DICTIONARY)), " ")
    word = _pick_by_hash(dictionary, "word")
    other_word = _pick_by_hash(dictionary, "other")
    return {
        "hex": hex_digest("hex"),
        "HEX": F.upper(hex_digest("hex")),
        "digits": F.regexp_replace(hex_digest("digits"), "[a-f]", ""),
        "base64": base64_digest("base64", ""),
        "mixed": base64_digest("mixed", "+/"),
        "upper": F.upper(base64_digest("upper", "+/")),
        "lower": F.lower(base64_digest("lower", "+/0-9")),
        "word": word,
        "WORD": F.upper(word),
        "other": other_word,
        "OTHER": F.upper(other_word),
    }


def _pick_by_hash(choices: Column, salt: str) -> Column:
    return choices[F.pmod(F.xxhash64(F.lit(salt), "id"), F.size(choices)).cast("int")]


def _to_printf_format(template: str, alphabet_names: list[str]) -> str:
    """Convert a template to a `printf` format with one positional argument per alphabet."""
    return re.sub(
        r"\{(\w+)(?::(\d+))?\}",
        lambda match: f"%{alphabet_names.index(match[1]) + 1}${'.' + match[2] if match[2] else ''}s",
        template,
    )
