"""Synthetic labelled findings for training the secret filter until reviewed findings are available.

Every value is generated from a hash of its row number. None is a real credential.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm.filters.secrets import DICTIONARY

# Context preceding a value: a secret's name, a non-secret name, or prose.
_SECRET_NAMES = (
    "password",
    "DB_PASSWORD",
    "passwd",
    "pwd",
    "secret",
    "client_secret",
    "SECRET_KEY",
    "token",
    "access_token",
    "authToken",
    "api_key",
    "apiKey",
    "secret_access_key",
    "credentials",
    "Authorization: Bearer",
)
_NON_SECRET_NAMES = (
    "sha256",
    "md5",
    "commit",
    "checksum",
    "digest",
    "etag",
    "uuid",
    "request_id",
    "token_id",
    "version",
    "order",
    "card",
    "file",
    "secret_name",
    "color",
    "title",
    "Note",
    "ref",
    "page",
    "host",
)
_OPERATORS = ("=", " = ", ": ", '="', ' = "', "='", '": "', " ", ' | = | "', " => '")
_PROSE = (
    "",
    "and so the ",
    "as was said in ",
    "see ",
    "wie bei der ",
    "que de la ",
    "(",
    '"',
    "it.\n",
)
_PROSE_ABOUT_SECRETS = ("the password is ", "use the token below ", "my secret was ")
_TRAILING_CONTEXTS = (
    "",
    "\n",
    '"',
    '",',
    "';",
    " and then the",
    " was the",
    " # keep safe",
    " is no token",
    ". Password rules",
)

_PATHS = (
    "",
    "crawl",
    "forum",
    "src/app.py",
    "notes.txt",
    ".env",
    "deploy/config.yaml",
    "tests/auth.py",
    "README.md",
)
_LISTING_PATHS = ("yarn.lock", "go.sum", "tests/fixtures/data.json")

_ISSUER_PREFIXES = (
    "ghp_",
    "github_pat_",
    "glpat-",
    "xoxb-",
    "sk_live_",
    "sk-",
    "hf_",
    "npm_",
    "AIza",
)
_PLACEHOLDERS = (
    "changeme",
    "password",
    "your_api_key_here",
    "YOUR_TOKEN_HERE",
    "xxxxxxxxxxxxxxxx",
    "********",
    "$DB_PASSWORD",
    "os.environ",
    "process.env.TOKEN",
    "REDACTED",
    "example-secret",
    "undefined",
    "required",
    "0000000000000000",
    "ghp_xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx",
    "sk-your-key-goes-here",
    "${SERVICE_SECRET}",
    "<enter-password>",
    "{{admin_password}}",
    "%(password)s",
)


def generate_synthetic_findings(
    spark: SparkSession, n_findings: int = 12_000
) -> DataFrame:
    """Generate synthetic secrets and common false positives in the schema that `train_secret_filter` expects."""
    secret_name = F.concat(
        _random_choice(_PROSE, 1),
        _random_choice(_SECRET_NAMES, 2),
        _random_choice(_OPERATORS, 3),
    )
    non_secret_name = F.concat(
        _random_choice(_PROSE + _PROSE_ABOUT_SECRETS, 1),
        _random_choice(_NON_SECRET_NAMES, 2),
        _random_choice(_OPERATORS, 3),
    )
    row_hash = F.sha2(F.col("id").cast("string"), 512)
    components = spark.range(n_findings).withColumns(
        {
            "hex": row_hash,
            "base64": F.left(F.base64(F.unhex(row_hash)), F.lit(64)),
            "secret_name": secret_name,
            "other_name": non_secret_name,
            "prose": _random_choice(_PROSE, 1),
            "anywhere": _random_choice(
                [
                    secret_name,
                    non_secret_name,
                    _random_choice(_PROSE, 1),
                    _random_choice(_PROSE_ABOUT_SECRETS, 1),
                ],
                4,
            ),
            "harmless": _random_choice([non_secret_name, _random_choice(_PROSE, 1)], 4),
            "words": F.transform(
                F.sequence(F.lit(1), _random_int(2, 4, 5)),
                lambda index: _random_choice(DICTIONARY, 20 + index),
            ),
        }
    )
    base64 = F.col("base64")
    alphanumeric = F.translate("base64", "+/", "aZ")
    letters = F.lower(F.translate("base64", "0123456789+/", "aeiouaeioute"))
    hexadecimal = _random_choice([F.col("hex"), F.col("hex"), F.upper("hex")], 6)
    random_string = _random_choice([hexadecimal, hexadecimal, base64, alphanumeric], 7)
    uuid = F.regexp_replace(
        _random_prefix(F.col("hex"), 32, 32), "(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
    )
    access_key = F.upper(
        F.concat(
            _random_choice(("AKIA", "ASIA"), 8),
            _random_prefix(_random_choice([alphanumeric, letters], 9), 16, 16),
        )
    )
    web_token = F.concat_ws(
        ".",
        F.concat(F.lit("eyJ"), _random_prefix(alphanumeric, 17, 40)),
        F.reverse(alphanumeric),
        "hex",
    )
    key_block = F.format_string(
        "-----BEGIN PRIVATE KEY-----\n%s\n-----END PRIVATE KEY-----",
        F.repeat(base64, 9),
    )
    api_token = F.concat(
        _random_choice(_ISSUER_PREFIXES, 10), _random_prefix(alphanumeric, 20, 48)
    )
    password = _random_prefix(
        F.overlay(
            F.translate("base64", "+/", "!#"), _random_int(0, 99, 11).cast("string"), 3
        ),
        8,
        18,
    )
    identifier = _random_choice(
        [
            F.array_join(F.transform("words", lambda word: F.initcap(word)), ""),
            F.upper(F.array_join("words", "_")),
            *(F.array_join("words", separator) for separator in "_-/."),
        ],
        12,
    )
    cased_letters = _random_choice([letters, F.upper(letters), F.initcap(letters)], 13)
    word = F.concat(
        _random_prefix(cased_letters, 6, 34), _random_choice(("", "", ".", "!"), 14)
    )
    number = _random_prefix(F.translate("hex", "abcdef", "135790"), 6, 24)

    cases = [
        (
            True,
            _random_choice(
                [access_key, access_key, api_token, api_token, web_token, key_block], 15
            ),
            F.col("anywhere"),
        ),
        (True, _random_prefix(random_string, 12, 64), F.col("secret_name")),
        (True, _random_choice([password, password, uuid], 15), F.col("secret_name")),
        (
            True,
            _random_prefix(random_string, 16, 64),
            _random_choice(_PROSE_ABOUT_SECRETS, 1),
        ),
        (
            False,
            _random_choice(
                [
                    _random_prefix(random_string, 8, 64),
                    _random_prefix(random_string, 16, 64),
                    uuid,
                ],
                15,
            ),
            F.col("harmless"),
        ),
        (
            False,
            _random_choice([_random_choice(_PLACEHOLDERS, 16), identifier], 15),
            F.col("anywhere"),
        ),
        (
            False,
            _random_choice([word, number], 15),
            _random_choice(
                [F.col("harmless"), _random_choice(_PROSE_ABOUT_SECRETS, 1)], 16
            ),
        ),
        (False, _random_prefix(word, 6, 12), F.col("anywhere")),
    ]
    after = _random_choice(_TRAILING_CONTEXTS, 17)
    path = _random_choice(_PATHS, 18)
    findings = [_finding_struct(*case, after, path) for case in cases]
    rare_findings = [
        _finding_struct(
            True,
            _random_prefix(alphanumeric, 4, 24),
            F.lit("postgres://app:"),
            F.lit("@db.example.com"),
            path,
        ),
        _finding_struct(
            False,
            _random_prefix(random_string, 40, 64),
            F.lit("oauth-token-utils v1.2 "),
            after,
            _random_choice(_LISTING_PATHS, 18),
        ),
    ]
    return components.select(
        F.inline(
            F.array(_random_choice([*findings, _random_choice(rare_findings, 15)], 19))
        )
    )


def _finding_struct(
    is_secret: bool, value: Column, before: Column, after: Column, path: Column
) -> Column:
    fields = {
        "value": value,
        "before": before,
        "after": after,
        "path": path,
        "is_secret": F.lit(is_secret),
    }
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def _random_int(low: int, high: int, seed: int | Column) -> Column:
    """Return a deterministic pseudorandom integer in [low, high] per row. Different seeds give independent values."""
    return (low + F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(high - low + 1))).cast(
        "int"
    )


def _random_choice(options: Sequence[str | Column], seed: int | Column) -> Column:
    return F.array(*map(F.lit, options))[_random_int(0, len(options) - 1, seed)]


def _random_prefix(text: Column, min_length: int, max_length: int) -> Column:
    return F.left(text, _random_int(min_length, max_length, 0))
