"""From raw documents to training shards: filter by language, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output and the data directory. Stages process the full text
regardless of length, accept nulls in any column and return empty output for empty input. All but the last return
rows unmodified, including any extra columns.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from curbstop.llm import jobs
from curbstop.llm.decontamination import find_contamination
from curbstop.llm.language_id import identify_languages
from curbstop.llm.mixing import mix_sources, explode_copies, round_robin_weights
from curbstop.llm.sharding import assign_shards, write_shards
from curbstop.llm.simhash import drop_near_duplicates
from curbstop.sources.scratch import Scratch, get_result_scratch, result_scope

# Kept low because a valid one- or two-word text can match several languages equally well.
MIN_LANGUAGE_SCORE = 0.1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no labelled language or contain no letters, including null and empty texts.

    A document's own label is ignored, and documents tied between two languages are kept. Duplicate rows are all kept
    or all dropped. If there is no labelled text to train on, the input is returned unchanged.
    """
    profiles = jobs.train_language_profiles(docs)
    if not profiles.languages:
        return docs
    scored = identify_languages(_with_document_struct(docs, "text"), profiles)
    return scored.filter(col("score") >= MIN_LANGUAGE_SCORE).select("document.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group (nulls last).

    Identical rows count as duplicates. Null, empty and blank texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    flagged = find_contamination(
        _with_document_struct(docs, "text"), jobs.read_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter(~col("contaminated")).select("document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source has its target share of the word count.

    A null source is treated as its own source. Null and empty texts contribute no words and are dropped. Duplicate
    rows are sampled the same number of times.
    """
    mixed = mix_sources(
        _with_document_struct(docs, "doc_id", "text", "source"),
        round_robin_weights(jobs.SOURCE_WEIGHTS),
    )
    return explode_copies(mixed).select("document.*")


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `size` (in bytes), `shard` and `slot` columns, overwriting any existing columns with those names.

    Identical texts, including nulls, get adjacent slots in the same shard, ordered by id. Each duplicate row gets
    its own slot.
    """
    return assign_shards(
        docs.withColumn("size", jobs.record_bytes()),
        jobs.N_SHARDS,
        col("text"),
        col("size"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is materialized in the shared directory and released once the next one is materialized.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    scratch = Scratch()
    for name, stage in STAGES:
        previous_scratch, scratch = scratch, Scratch()
        with previous_scratch, result_scope():
            docs = scratch.materialize(stage(spark, docs, sf_dir), name)
    get_result_scratch().adopt(scratch)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="new folder that gets one Parquet folder per shard"
    )
    arguments = parser.parse_args(argv)
    write_shards(
        run(jobs.get_sized_session(arguments.data), arguments.data), arguments.output
    )


def _with_document_struct(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select `input_cols` plus the full row as a `document` struct, so operator output cannot overwrite its columns."""
    return docs.select(struct("*").alias("document"), *input_cols)


if __name__ == "__main__":
    main()
