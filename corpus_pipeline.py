"""Corpus pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage takes `(spark, docs, data_dir)`. All but the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from dockside.llm import bpe, mixing, quality
from dockside.llm.line_dedup import drop_repeated_lines
from dockside.llm.near_dedup import find_near_duplicate_groups
from dockside.llm.queries import (
    SOURCE_WEIGHT_CYCLE,
    read_labels,
    read_table,
    load_word_tokenizer,
)
from dockside.sources.scratch import stage


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Select documents by importance resampling towards those labelled as high quality."""
    resampled = quality.resample(
        _pack_extra_columns(docs), read_labels(spark, data_dir, "quality")
    )
    return _unpack_extra_columns(resampled.filter("kept"), docs.columns)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Leave each repeated line in the first document that holds it. Every document stays."""
    cleaned = _unpack_extra_columns(
        drop_repeated_lines(_pack_extra_columns(docs)), docs.columns
    )
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (80% overlap of five-word shingles)."""
    groups = find_near_duplicate_groups(docs, shingle_words=5, threshold=0.8)
    duplicates = stage(groups.filter("NOT kept").select("doc_id"))
    return _unpack_extra_columns(
        _pack_extra_columns(docs).join(duplicates, "doc_id", "left_anti"), docs.columns
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source's word share matches its weight."""
    plan = mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHT_CYCLE)
    )
    return _unpack_extra_columns(
        mixing.apply_mix_plan(_pack_extra_columns(docs), plan), docs.columns
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's token ids and their decoded text."""
    tokenizer = load_word_tokenizer()
    # Materialize the ids so that no task needs two Python workers, one to encode and one to decode.
    decoded = bpe.decode(stage(bpe.encode(docs, tokenizer)), tokenizer)
    return decoded.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "text AS decoded"
    )


STAGES = [
    ("quality_classifier", select_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's documents, materializing to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_step) = STAGES
    for _, step in upstream_stages:
        docs = stage(step(spark, docs, sf_dir))
    return last_step(spark, docs, sf_dir)


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except `text` into a struct so that operators can't overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))


def _unpack_extra_columns(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(
        *(c if c == "text" else col("others")[c].alias(c) for c in columns)
    )
