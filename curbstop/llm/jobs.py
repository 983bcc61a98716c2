"""Jobs that run each corpus operator with its production parameters, given a Spark session and a data directory.

The directory contains `documents` (doc_id, text, lang, source), `benchmark` (item_id, text) and `embeddings` (vec_id,
embedding), each stored as NAME.parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    crc32,
    format_string,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    try_element_at,
    xxhash64,
)

from curbstop.llm.decontamination import find_contamination
from curbstop.llm.documents import is_held_out
from curbstop.llm.language_id import (
    LanguageProfiles,
    identify_languages,
    fit_language_profiles,
)
from curbstop.llm.language_model import score_documents
from curbstop.llm.line_dedup import remove_repeated_lines
from curbstop.llm.mixing import mix_sources, round_robin_weights, word_count
from curbstop.llm.secret_scan import SECRET_PATTERNS, find_secrets
from curbstop.llm.sharding import assign_shards
from curbstop.llm.simhash import group_near_duplicates
from curbstop.llm.surrogates import replace_personal_data
from curbstop.llm.vector_search import build_index, search, quantize_vector
from curbstop.session import build_session, set_defaults, shuffle_sizing
from curbstop.sources import files
from curbstop.sources.scratch import Scratch, materialize

LANGUAGE_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
SOURCE_WEIGHTS = (5, 2, 1)
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
N_SHARDS = 24

# Per-document overhead in a shard, in addition to the text.
RECORD_HEADER_BYTES = 8

# Spark config key for the surrogate secret. Anyone can reproduce surrogates made with the default, so set your own.
SURROGATE_SECRET_SETTING = "spark.curbstop.surrogateSecret"
PUBLIC_SURROGATE_KEY = "curbstop"


def get_sized_session(data_dir: str) -> SparkSession:
    """Return a session with shuffle partitions sized to the input tables, unless the count is already configured."""
    spark = build_session()
    set_defaults(spark, shuffle_sizing(spark, files.size(spark, data_dir)))
    return spark


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_language_profiles(docs: DataFrame) -> LanguageProfiles:
    """Fit language profiles on the labelled documents, excluding the held-out fold."""
    return fit_language_profiles(docs.filter(~is_held_out(LANGUAGE_FOLDS)))


def record_bytes() -> Column:
    return (coalesce(octet_length("text"), lit(0)) + RECORD_HEADER_BYTES).cast("long")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on an 80% split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(LANGUAGE_FOLDS).alias("held_out")
    predictions_df = identify_languages(
        docs.select("doc_id", "text"), train_language_profiles(docs)
    )
    return predictions_df.select(
        "doc_id", held_out, "lang_pred", "score", "bits_per_byte"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a recurrent model trained on a 90% split."""
    return score_documents(
        read_table(spark, data_dir, "documents"), is_held_out(LANGUAGE_MODEL_FOLDS)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines within and across documents, keeping the first occurrence."""
    deduplicated_df = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "text", size("removed_lines").cast("long").alias("n_removed_lines")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest of those matching known patterns."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans,
            lambda span: format_string(
                "%s:%d:%d", span["kind"], span["start"], span["end"]
            ),
        )
        return array_join(formatted, ",")

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix with round-robin source weights of 5, 2 and 1."""
    docs = read_table(spark, data_dir, "documents")
    sizes_df = materialize(
        docs.select("doc_id", "source", word_count(col("text")).alias("size")), "sizes"
    )
    mixed_df = mix_sources(
        sizes_df,
        round_robin_weights(SOURCE_WEIGHTS),
        size=col("size"),
        identity=["doc_id", "size"],
    )
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by inner product, with vectors quantized to steps of 1/256."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantize_vector(col("embedding"), scale=256).alias("vector")
    )
    return search(
        build_index(vectors_df), vectors_df.filter(col("vec_id") % 50 == 0), k=5
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates."""
    secret = spark.conf.get(SURROGATE_SECRET_SETTING, PUBLIC_SURROGATE_KEY)
    pseudonymized_df = replace_personal_data(
        read_table(spark, data_dir, "documents"), secret
    )
    return pseudonymized_df.select(
        "doc_id", "text", size("entities").cast("long").alias("n_entities")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and highest-coverage item."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    contamination_df = find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    )
    max_coverage = array_max("matches.coverage")
    best_position = array_position("matches.coverage", max_coverage).cast("int")
    return contamination_df.select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        try_element_at("matches.item_id", best_position).alias("item_id"),
        coalesce(max_coverage, lit(0.0)).alias("coverage"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards of roughly equal byte size, co-locating identical texts."""
    records_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        record_bytes().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        xxhash64("text").alias("digest"),
    )
    with Scratch() as scratch:
        sharded_df = assign_shards(
            scratch.materialize(records_df, "records"),
            N_SHARDS,
            col("digest"),
            col("size"),
        )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = group_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


JOBS = (
    document_languages,
    language_model_scores,
    deduplicated_lines,
    secret_spans,
    source_mix,
    nearest_embeddings,
    pseudonymized_documents,
    benchmark_contamination,
    shard_assignment,
    near_duplicate_groups,
)
