"""Detect and redact passwords, keys and tokens, using a random forest to filter out false positives.

A high-recall regex extracts candidates: assigned values, long unusual tokens, passwords in URLs and private key blocks.
Most are harmless, such as checksums, ids, placeholders or long words. The forest classifies each candidate by its
length, character transitions, dictionary coverage, source path and surrounding words.

Everything runs as row-level Spark SQL expressions, so a scan needs no shuffle and no Python worker.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.reuse import let
from closebell.llm.columns import pack_columns, text_of, unpack_columns
from closebell.llm.filters.trees import TreeModel, as_features, fit_forest

# Issuer prefix patterns, by key type.
KNOWN_PREFIXES = {
    "private_key": r"-----BEGIN ",
    "cloud_access_key": r"(?:AKIA|ASIA)[A-Z0-9]{16}|AIza",
    "code_host_token": r"gh[pousr]_|github_pat_|glpat-",
    "chat_token": r"xox[abprs]-",
    "api_key": r"[sr]k_live_|sk-|hf_|npm_",
    "web_token": r"eyJ[\w-]+\.",
}

# Context keywords suggesting that a candidate is a secret or a false positive, respectively.
SECRET_WORDS = r"passw(?:or)?d|passphrase|pwd|secret|token|credential|bearer|auth(?!or\b)|(?:api|access|private).?key"
HARMLESS_WORDS = (
    r"sha\d*|md5|hash|commit|checksum|digest|etag|uuid|id|version|order|card|file|name"
)

# Path patterns where candidates tend to be real secrets or false positives, respectively.
CONFIG_PATHS = (
    r"\.env|config|settings|secret|credential|deploy|\.(?:ya?ml|ini|pem|properties)$"
)
SAMPLE_PATHS = r"test|example|sample|fixture|mock|readme|\.(?:lock|sum|md)$"

# Common words in placeholders and identifiers.
DICTIONARY = """
    access account admin api application auth base buffer build cache change class client code config connection
    context controller create data default delete demo dummy enabled enter env environ error event example factory fake
    false field file from get goes handler header here hidden http index input insert instance internal java key lib
    list load local main manager message model module name none null number object optional output pass password path
    placeholder private provider public read redacted replace request required response result sample secret server
    service session set settings share some source src string system test text the this token true type undefined
    update user usr util value with word write xxx your
    """.split()

# A private key in PEM or PGP armour. Line breaks may be escaped or missing, and the block may be truncated.
_KEY_LABEL = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_KEY_HEADER = r"(?:Proc-Type|DEK-Info): [^\s\\]{1,80}+|(?:Version|Comment|Charset): [^\r\n\\]{0,200}+"
_KEY_BLOCK = (
    rf"-----BEGIN {_KEY_LABEL}(?:(?:\s|\\[nr])++(?:{_KEY_HEADER})){{0,8}}+"
    rf"(?:\s*+[A-Za-z0-9+/=\\]{{16,}}+)++(?:[A-Za-z0-9+/=\\\s]*+-----END {_KEY_LABEL})?"
)

# A quoted password may contain punctuation that would terminate other values.
_PASSWORD_NAME = r"(?i:password|passwd|passphrase|pwd|secret)"
_QUOTED_PASSWORD = (
    rf"""(?<=["'])(?<={_PASSWORD_NAME}["']? ?[=:]>? ?["'])[^\s"']{{6,}}+(?=["'])"""
)

_TOKEN = r"[A-Za-z0-9+/_-]"
_CANDIDATE = r"(?<![A-Za-z0-9])(?=\S{6})(?:%s)" % "|".join(
    [
        _KEY_BLOCK,
        _QUOTED_PASSWORD,
        r"(?<=:)(?<=://[^\s:@/]{1,64}:)[^\s:@/]{4,}+(?=@)",
        r"""(?<=[=:][ \t]{0,2}["']?)(?!//)[^\s"'`,;:=&<>()\[\]{}]{6,}+={0,2}""",
        rf"(?<!{_TOKEN})(?![A-Z]?[a-z]++(?!{_TOKEN})){_TOKEN}{{16,}}+(?:\.{_TOKEN}{{16,}}+){{0,2}}={{0,2}}",
    ]
)

_CHAR_CLASS_RUN = r"[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"
_CHARS_BEFORE, _CHARS_AFTER = 40, 24


def train_secret_filter(
    findings: DataFrame, max_findings: int = 50_000, n_trees: int = 25, depth: int = 10
) -> TreeModel:
    """Fit the random forest on at most ``max_findings`` reviewed findings.

    Each finding has a ``value``, the text ``before`` and ``after`` it, a ``path`` and a boolean ``is_secret`` label.
    Null labels are ignored. If you have no reviewed findings yet, use `secret_examples.generate_synthetic_findings`.
    """
    features = _candidate_features(*map(text_of, ("value", "before", "after", "path")))
    examples = findings.select(
        F.col("is_secret").alias("label"), features.alias("features")
    )
    return fit_forest(examples, max_findings, n_trees, depth)


def scan_secrets(
    docs: DataFrame,
    model: TreeModel,
    text: str = "text",
    path: str | None = None,
    threshold: float = 0.5,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Add ``n_candidates``, the detected ``secrets``, and ``redacted``, the text with secrets replaced by ``mask``.

    Each secret has a zero-based ``start`` and a ``length`` in code points, a ``kind`` and a ``score``. If a value
    scores at least ``threshold`` anywhere in a text, every candidate with that value in the same text is a secret.
    A null or empty text has no candidates, and a text without secrets is returned unchanged.

    Args:
        path: Optional column holding the source of each text, such as a file name.
    """
    packed = pack_columns(
        docs,
        original=F.col(text),
        text=text_of(text),
        path=text_of(path) if path else F.lit(""),
    )
    classified = _with_verdicts(
        _with_scores(_with_candidates(packed), model), threshold
    )
    secrets = F.filter("candidates", lambda candidate: candidate.is_secret)

    def redact_segment(gap: Column, candidate: Column) -> Column:
        return F.concat_ws(
            "", gap, F.when(candidate.is_secret, mask).otherwise(candidate.value)
        )

    redacted = F.array_join(F.zip_with("gaps", "candidates", redact_segment), "")
    return unpack_columns(
        classified,
        n_candidates=F.size("values").cast("long"),
        secrets=F.transform(secrets, _secret_struct),
        redacted=F.when(F.size(secrets) > 0, redacted).otherwise(F.col("original")),
    )


def _with_candidates(df: DataFrame) -> DataFrame:
    """Split each text into candidate ``values`` and the ``gaps`` around them, with candidate end offsets in ``ends``."""
    lengths = F.transform(
        "values", lambda value, index: F.length(F.col("gaps")[index]) + F.length(value)
    )
    return (
        df.withColumn("values", F.regexp_extract_all("text", F.lit(_CANDIDATE), 0))
        .withColumn("gaps", F.when(F.size("values") > 0, F.split("text", _CANDIDATE)))
        .withColumn("ends", _prefix_sums(lengths))
    )


def _with_scores(df: DataFrame, model: TreeModel) -> DataFrame:
    values, gaps = F.col("values"), F.col("gaps")

    def add_context(value: Column, index: Column) -> Column:
        before = F.concat_ws(
            "", F.get(gaps, index - 1), F.get(values, index - 1), gaps[index]
        )
        return F.struct(
            value.alias("value"),
            F.right(before, F.lit(_CHARS_BEFORE)).alias("before"),
            F.left(gaps[index + 1], F.lit(_CHARS_AFTER)).alias("after"),
        )

    findings = F.transform(values, add_context)
    features = F.transform(
        findings,
        lambda finding: _candidate_features(
            finding.value, finding.before, finding.after, F.col("path")
        ),
    )
    scores = F.expr(
        f"transform(features, candidate -> {model.probability_sql('candidate')})"
    )
    return df.withColumn("features", features).withColumn("scores", scores)


def _with_verdicts(df: DataFrame, threshold: float) -> DataFrame:
    scores = F.col("scores")
    positive_values = F.filter("values", lambda _, index: scores[index] >= threshold)
    negative_values = F.filter("values", lambda _, index: scores[index] < threshold)

    def classify_candidates(conflicting_values: Column) -> Column:
        def build_candidate(value: Column, index: Column) -> Column:
            is_secret = (scores[index] >= threshold) | F.array_contains(
                conflicting_values, value
            )
            fields = {
                "value": value,
                "end": F.col("ends")[index],
                "score": scores[index],
                "is_secret": is_secret,
            }
            return F.struct(*(field.alias(name) for name, field in fields.items()))

        return F.transform("values", build_candidate)

    return df.withColumn(
        "candidates",
        let(F.array_intersect(positive_values, negative_values), classify_candidates),
    )


def _secret_struct(secret: Column) -> Column:
    length = F.length(secret.value)
    kinds = (
        F.when(secret.value.rlike(f"^(?:{prefix})"), kind)
        for kind, prefix in KNOWN_PREFIXES.items()
    )
    return F.struct(
        (secret.end - length).alias("start"),
        length.alias("length"),
        F.coalesce(*kinds, F.lit("generic")).alias("kind"),
        secret.score.alias("score"),
    )


def _candidate_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    """Build the feature struct for a candidate. Only context on the same line is used."""
    before = F.lower(F.substring_index(F.right(before, F.lit(_CHARS_BEFORE)), "\n", -1))
    after = F.lower(F.substring_index(F.left(after, F.lit(_CHARS_AFTER)), "\n", 1))
    length = F.greatest(F.length(value), F.lit(1))
    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))

    def coverage(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    features = {
        "length": length,
        "transitions": (F.regexp_count(value, F.lit(_CHAR_CLASS_RUN)) - 1) / length,
        "repeats": coverage(r"(.)(?=\1)"),
        "digits": coverage("[0-9]+"),
        "capitals": coverage("[A-Z]+"),
        "separators": coverage(r"[-_./]+"),
        "non_ascii": coverage(r"[^\x00-\x7F]+"),
        "dictionary": coverage(f"(?i){dictionary_pattern}"),
        "known_prefix": value.rlike(f"^(?:{'|'.join(KNOWN_PREFIXES.values())})"),
        "settings_path": F.lower(path).rlike(CONFIG_PATHS),
        "sample_path": F.lower(path).rlike(SAMPLE_PATHS),
        "assigned": before.rlike(r"""[=:]\s*["']?$"""),
        "secret_name": before.rlike(rf"(?:{SECRET_WORDS})\w*\W*$"),
        "secret_before": before.rlike(SECRET_WORDS),
        "secret_after": after.rlike(SECRET_WORDS),
        "harmless_name": before.rlike(rf"(?<![a-z])(?:{HARMLESS_WORDS})\W*$"),
        "url_password": before.endswith(":") & after.startswith("@"),
    }
    return as_features(features)


def _prefix_sums(numbers: Column) -> Column:
    """Compute an array's inclusive prefix sums by recursive doubling, to stay fast on texts with many candidates."""

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums,
            lambda total, index: total + F.nvl(F.get(sums, index - offset), F.lit(0)),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(numbers) + 1).cast("int")),
        numbers,
        add_shifted,
    )
