"""Pipeline that turns raw documents into training token ids. It is part of `closebell.llm` and uses its operators.

Each stage takes a session, the previous stage's output and the directory of input tables. All stages except the last
preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm import jobs, mixing
from closebell.llm.columns import pack_columns
from closebell.llm.filters import quality, secrets
from closebell.llm.filters.secret_examples import generate_synthetic_findings
from closebell.llm.similarity import jaccard
from closebell.llm.tokens import bpe
from closebell.llm.tokens.vocabulary import read_vocabulary, tokenizer_path
from closebell.workspace import materialize_as_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained quality classifier, including those with no words."""
    model = quality.co_train(docs, jobs.read_table(spark, sf_dir, "labels"))
    scored_df = quality.score_quality(
        _project_operator_input(docs, "text", *model.categories), model
    )
    return scored_df.filter("kept").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles).

    Documents with no words are always kept.
    """
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. Documents without secrets, including null texts, are unchanged."""
    model = secrets.train_secret_filter(generate_synthetic_findings(spark))
    scanned_df = secrets.scan_secrets(
        _project_operator_input(docs, "text", "source"), model, path="source"
    )
    n_chars = F.when(F.size("secrets") > 0, F.length("redacted")).otherwise(
        F.col("row.n_chars")
    )
    redacted_row = (
        F.col("row").withField("text", F.col("redacted")).withField("n_chars", n_chars)
    )
    return scanned_df.select(redacted_row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three times each, so that per-source word counts follow the cyclic weights 1, 2, 3."""
    sized_df = mixing.with_sizes(
        _project_operator_input(docs, "doc_id", "text", "source")
    )
    plan = mixing.plan_mix(
        sized_df, mixing.cyclic_source_weights(docs, jobs.SOURCE_WEIGHTS)
    )
    return mixing.explode_epochs(
        mixing.apply_mix(sized_df.drop("size", "text"), plan)
    ).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids as little-endian 32-bit integers, with the SHA-256 of the decoded text.

    A null text has no token ids or digest.
    """
    vocabulary = read_vocabulary(tokenizer_path(jobs.ENCODING_TOKENIZER))
    encoded_df = bpe.encode(docs, vocabulary, as_bytes=True, round_trip=True)
    digest = F.sha2("decoded", 256).alias("decoded_sha256")
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", digest
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in shared storage."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def _project_operator_input(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's input columns and pack the originals into ``row`` so its outputs can't overwrite them."""
    return pack_columns(docs, **{name: F.col(name) for name in columns})
