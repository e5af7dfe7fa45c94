"""Queries that run each corpus operator on a full table from a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from dockside.llm import bpe, mixing, quality, toxicity, vector_search
from dockside.llm.documents import lowercase_ascii
from dockside.llm.exact_dedup import mark_exact_duplicates
from dockside.llm.html_extraction import extract_main_text
from dockside.llm.line_dedup import drop_repeated_lines
from dockside.llm.near_dedup import find_near_duplicate_groups
from dockside.llm.pii import replace_pii

SOURCE_WEIGHT_CYCLE = (1, 2, 3)

# Session config for the PII surrogate secret. The default is public, so use it only for testing.
SURROGATE_SECRET_CONF = "spark.dockside.pii.secret"
_TRIAL_KEY = "dockside trial key"

_IS_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read one column of the labels table as `(doc_id, label)`."""
    return read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", f"{column} AS label"
    )


def load_word_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the 49k word-level BPE tokenizer from `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return Tokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to sample from each document, with round-robin source weights 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHT_CYCLE)
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in each document with surrogate values."""
    secret_key = spark.conf.get(SURROGATE_SECRET_CONF, _TRIAL_KEY).encode()
    replaced = replace_pii(read_table(spark, data_dir, "documents"), secret_key)
    return replaced.select("doc_id", "text", "n_replaced", "replacements")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with 20% of the labels held out, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit(
        docs, read_labels(spark, data_dir, "toxic").filter(f"NOT {_IS_HELD_OUT}")
    )
    return model.score(docs).selectExpr(
        "doc_id", f"{_IS_HELD_OUT} AS held_out", "score", "predicted", "log_ratio"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, returning each document's line counts and a hash of its remaining text."""
    deduplicated = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    tokenizer = load_word_tokenizer()
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), tokenizer)
    return bpe.decode(encoded, tokenizer).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by quantised inner product."""
    vectors = vector_search.quantise(
        read_table(spark, data_dir, "embeddings"), scale=64
    )
    return vector_search.search_top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether quality resampling selects it."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_labels(spark, data_dir, "quality")
    return quality.resample(docs, labels).select(
        "doc_id", "log_weight", "sampling_key", "kept"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a 0.85 similarity threshold."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, shingle_words=3, threshold=0.85)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact-duplicate documents and mark the one to keep in each group."""
    digest_expr = f"sha2(coalesce({lowercase_ascii('text')}, ''), 256) AS text_sha256"
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", digest_expr
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )
