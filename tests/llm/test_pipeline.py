import os
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, udf

import corpus_pipeline
from curbstop.llm import cli, jobs
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text
from tests.support import to_multiset, configured, create_df, collect_records

BENCHMARK_ITEM = generate_text(1001, 40)
INJECTED_DOCS = {
    900: None,
    901: "12 34 !!",
    902: "これは日本語の文章です",
    903: generate_text(0, 60).upper(),
    904: f"{generate_text(1002, 4000)} first",
    905: f"{generate_text(1002, 4000)} second",
    906: f"{generate_text(1003, 30)} {BENCHMARK_ITEM}",
}


def write_tables(spark, target_dir, rows):
    conflicting_columns = dict.fromkeys(
        ["score", "matches", "copies", "copy", "document", "key"], col("doc_id")
    )
    create_df(spark, DOCUMENT_SCHEMA, rows).withColumns(
        conflicting_columns
    ).write.parquet(f"{target_dir}/documents.parquet")
    create_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{target_dir}/benchmark.parquet"
    )
    return str(target_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rows = [
        (doc_id, generate_text(doc_id, 60), "aa", f"s{doc_id % 3}")
        for doc_id in range(300)
    ]
    rows += [(doc_id, text, None, "s2") for doc_id, text in INJECTED_DOCS.items()]
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), [*rows, rows[5]])


@pytest.fixture(scope="module")
def outputs(spark, data_dir):
    docs = jobs.read_table(spark, data_dir, "documents")
    stage_dfs = [docs]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], data_dir).write.parquet(f"{data_dir}/{name}")
        stage_dfs.append(spark.read.parquet(f"{data_dir}/{name}"))
    return stage_dfs


def test_each_filter_drops_only_its_injected_documents(outputs):
    ids = [Counter(row.doc_id for row in docs.collect()) for docs in outputs[:4]]
    assert [sorted(before - after) for before, after in zip(ids, ids[1:])] == [
        [900, 901, 902],
        [5, 903, 905],
        [906],
    ]
    assert all(
        docs.dtypes == outputs[0].dtypes
        and to_multiset(docs).keys() <= to_multiset(outputs[0]).keys()
        for docs in outputs[:-1]
    )


def test_mixing_applies_weights_and_sharding_preserves_rows(outputs):
    *_, mixed_df, sharded_df = outputs
    word_counts = Counter()
    for row in collect_records(mixed_df):
        word_counts[row["source"]] += len(row["text"].split())
    assert (
        word_counts["s0"] / word_counts["s1"] == pytest.approx(5 / 2, rel=0.02)
        and word_counts["s2"] < word_counts["s1"]
    )
    assert (
        to_multiset(sharded_df.select(*mixed_df.columns)) == to_multiset(mixed_df)
        and max(to_multiset(mixed_df).values()) == 3
    )
    assert sharded_df.select("shard", "slot").distinct().count() == mixed_df.count()
    assert sharded_df.select("shard").distinct().count() == jobs.N_SHARDS


def test_run_with_task_retries_matches_staged_output_and_uses_checkpoint_dir(
    spark, data_dir, outputs, tmp_path, monkeypatch
):
    @udf("boolean")
    def fail_first_attempt():
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 0
        ):
            raise ConnectionError("executor lost")
        return True

    def inject_failure(stage):
        return lambda spark, docs, input_dir: stage(
            spark, docs.filter(fail_first_attempt()), input_dir
        )

    stages = [(name, inject_failure(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert to_multiset(corpus_pipeline.run(spark, data_dir)) == to_multiset(
                outputs[-1]
            )
    assert [name.split("-")[1] for name in os.listdir(tmp_path)] == ["sharding"]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [3, 4, 4, None]),
        ("near_dedup", [1, 3, 4]),
        ("decontamination", [1, 2, 4, 4, None, None]),
        ("mixing", [3, 4, 4, None]),
        ("sharding", [1, 2, 3, 4, 4, None, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, kept):
    long_text = f"{generate_text(1, 100_000)} {BENCHMARK_ITEM}"
    short_text = generate_text(2, 50)
    rows = [
        (1, None, "aa", None),
        (2, "", "aa", None),
        (3, long_text, "aa", None),
        *[(4, short_text, "aa", None)] * 2,
    ]
    conflicting_columns = dict.fromkeys(
        ["SCORE", "document", "contaminated", "copies", "count", "_key", "a.b"],
        lit("own"),
    )
    docs = create_df(
        spark, DOCUMENT_SCHEMA, [*rows, (None, short_text, "aa", None), (None,) * 4]
    ).withColumns(conflicting_columns)
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, docs, data_dir).toArrow().select(docs.columns)
    assert (
        Counter(result["doc_id"].to_pylist()) == Counter(kept)
        and to_multiset(result).keys() <= to_multiset(docs).keys()
    )
    assert stage(spark, docs.limit(0), data_dir).collect() == []


def test_cli_commands_write_shards_and_single_job_output(
    spark, data_dir, outputs, tmp_path
):
    corpus_pipeline.main([data_dir, str(tmp_path / "shards")])
    assert len(list(tmp_path.glob("shards/shard=*"))) == jobs.N_SHARDS
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select(*outputs[-1].columns)
    ) == to_multiset(outputs[-1])

    cli.main(["benchmark_contamination", data_dir, str(tmp_path / "leaks")])
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "leaks")).filter("contaminated")
    ) == to_multiset([(906, True, 1, 1, 1.0)])


@pytest.mark.parametrize(
    ("rows", "n_rows"), [([], 0), ([(1, "words without any label", None, None)], 1)]
)
def test_handles_empty_or_unlabelled_corpus(spark, tmp_path, rows, n_rows):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows)).count()
        == n_rows
    )
