"""Jobs that run the operators with their production parameters on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``. Each job reads only the
tables it needs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm import mixing
from closebell.llm.columns import text_of
from closebell.llm.filters import line_frequency, quality, secrets, urls
from closebell.llm.filters.secret_examples import generate_synthetic_findings
from closebell.llm.pages import main_text
from closebell.llm.similarity import jaccard, top_k
from closebell.llm.tokens import bpe, prefix_counts
from closebell.llm.tokens.vocabulary import read_vocabulary, tokenizer_path
from closebell.workspace import materialize_as_table

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the named Parquet table from the ``source`` directory."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secret locations and the hash of its redacted text. Secret values are not included."""
    model = secrets.train_secret_filter(generate_synthetic_findings(spark))
    return secrets.scan_secrets(
        read_table(spark, source, "documents"), model, path="source"
    ).select(
        "doc_id",
        "n_candidates",
        F.size("secrets").cast("long").alias("n_secrets"),
        "secrets",
        F.sha2(text_of("redacted"), 256).alias("redacted_sha256"),
    )


def token_counts(spark: SparkSession, source: str, limit: int = 1024) -> DataFrame:
    """Count each document's tokens and the characters that fit in a context window of ``limit`` tokens."""
    vocabulary = read_vocabulary(tokenizer_path(COUNTING_TOKENIZER))
    docs = read_table(spark, source, "documents").withColumn(
        "n_bytes", F.octet_length(text_of("text")).cast("long")
    )
    counts_df = prefix_counts.count_tokens(docs, vocabulary, limit)
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and markup."""
    pages = read_table(spark, source, "pages")
    extracted_df = main_text.extract_main_text(
        pages, main_text.train_block_labeller(pages)
    )
    return extracted_df.select(
        "page_id", "url", "text", "n_chars", "n_blocks", "n_kept_blocks"
    )


def encoding_digests(spark: SparkSession, source: str) -> DataFrame:
    """Hash each document's token ids and decoded text so that tokenizer builds can be compared."""
    vocabulary = read_vocabulary(tokenizer_path(ENCODING_TOKENIZER))
    encoded_df = bpe.encode(
        read_table(spark, source, "documents"),
        vocabulary,
        as_bytes=True,
        round_trip=True,
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded_df.select("doc_id", "n_tokens", *digests)


def nearest_vectors(
    spark: SparkSession,
    source: str,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find each query's top ``k`` neighbours by quantized inner product, excluding the query itself.

    The queries are the embeddings whose id is a multiple of ``query_every``.
    """
    embeddings = read_table(spark, source, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize_vector(F.col("embedding"), scale).alias("vector")
    )
    return top_k.search(
        top_k.build_index(vectors),
        vectors.filter(F.col("vec_id") % query_every == 0),
        k,
    )


def line_rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that are too short, too repetitive or mostly source boilerplate, and report the metrics used."""
    evaluated_df = line_frequency.evaluate_documents(
        read_table(spark, source, "documents")
    )
    return evaluated_df.withColumn(
        "n_removed_lines", F.size("removed_lines").cast("long")
    ).drop("removed_lines")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality with a model co-trained from a small labelled subset."""
    docs = read_table(spark, source, "documents")
    scored_df = quality.score_quality(
        docs, quality.co_train(docs, read_table(spark, source, "labels"))
    )
    return scored_df.select(
        "doc_id", "quality_score", "content_score", "metadata_score", "kept"
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    sized_df = mixing.with_sizes(read_table(spark, source, "documents")).select(
        "doc_id", "source", "size", "draw"
    )
    sized_df = materialize_as_table(sized_df)
    mixed_df = mixing.apply_mix(
        sized_df,
        mixing.plan_mix(
            sized_df, mixing.cyclic_source_weights(sized_df, SOURCE_WEIGHTS)
        ),
    )
    sampled_size = F.col("size") * F.col("copies")
    return mixed_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_size.alias("taken"),
        "copies",
        "source",
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their word 4-grams, with a threshold of 0.85."""
    return jaccard.jaccard_groups(
        read_table(spark, source, "documents"), width=4, threshold=0.85
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to trees trained on host keyword labels."""
    pages = read_table(spark, source, "pages").select("page_id", "url")
    classified_df = urls.classify_urls(
        pages, urls.train_url_filter(urls.label_by_host_words(pages)), URL_RULES
    )
    return classified_df.drop("url")
