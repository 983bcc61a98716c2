"""Edge cases that every document operator must handle: extra columns, nulls, duplicate rows and empty input."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, lpad

from curbstop.llm import jobs
from curbstop.llm.decontamination import find_contamination
from curbstop.llm.documents import is_held_out, with_computed_columns
from curbstop.llm.language_id import identify_languages
from curbstop.llm.language_model import score_documents
from curbstop.llm.line_dedup import remove_repeated_lines
from curbstop.llm.mixing import mix_sources, round_robin_weights
from curbstop.llm.secret_scan import find_secrets
from curbstop.llm.sharding import assign_shards
from curbstop.llm.simhash import drop_near_duplicates, group_near_duplicates
from curbstop.llm.surrogates import replace_personal_data
from curbstop.sources.scratch import Scratch
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import to_multiset, create_df


def make_benchmark(docs):
    return create_df(
        docs.sparkSession,
        "item_id long, text string, matches int",
        [(1, generate_text(0, 20), 0)],
    )


# Operators that pass other columns through, each paired with the columns it adds.
COLUMN_ADDING_OPERATORS = {
    "language": (
        lambda docs: identify_languages(docs, jobs.train_language_profiles(docs)),
        "lang_pred score bits_per_byte",
    ),
    "lines": (remove_repeated_lines, "removed_lines"),
    "secrets": (find_secrets, "secrets"),
    "mixing": (
        lambda docs: mix_sources(docs, round_robin_weights([2, 1])),
        "size source_size target copies",
    ),
    "surrogates": (lambda docs: replace_personal_data(docs, "key"), "entities"),
    "contamination": (
        lambda docs: find_contamination(docs, make_benchmark(docs)),
        "matches contaminated",
    ),
    "shards": (
        lambda docs: assign_shards(docs, 3, col("text"), length("text")),
        "shard slot",
    ),
}
REPORTING_OPERATORS = {
    "scores": lambda docs: score_documents(docs, is_held_out(3)),
    "groups": group_near_duplicates,
}
OPERATORS = (
    {name: operator for name, (operator, _) in COLUMN_ADDING_OPERATORS.items()}
    | REPORTING_OPERATORS
    | {"dedup": drop_near_duplicates}
)

CONFLICTING_COLUMN_NAMES = """SCORE size key _key _row _computed _found _place _number _table__key_ row rank count first lines kind draw
    fingerprint weight place position shard slot copies target secrets matches entities removed_lines a.b""".split()


@pytest.fixture(scope="module")
def awkward(spark):
    rows = [(doc_id, text, "aa", "s") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(20, generate_text(0, 80), "aa", None)] * 3 + [
        (20, generate_text(1, 9), None, "t"),
        (None, generate_text(2, 9), "bb", "t"),
    ]
    return create_df(spark, DOCUMENT_SCHEMA, [*rows, (None,) * 4]).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


@pytest.mark.parametrize("name", COLUMN_ADDING_OPERATORS)
def test_preserves_rows_and_passthrough_columns(awkward, name):
    operator, added_columns = COLUMN_ADDING_OPERATORS[name]
    result = operator(awkward)
    assert sorted(map(str.lower, result.columns)) == sorted(
        {*map(str.lower, awkward.columns), *added_columns.split()}
    )
    passthrough_columns = [
        f"`{column}`"
        for column in awkward.columns
        if column.lower() not in added_columns.split()
    ]
    assert to_multiset(
        result.toArrow().select([column.strip("`") for column in passthrough_columns])
    ) == to_multiset(awkward.select(*passthrough_columns))


@pytest.mark.parametrize("name", REPORTING_OPERATORS)
def test_reports_every_input_row(awkward, name):
    assert to_multiset(
        REPORTING_OPERATORS[name](awkward).toArrow().select(["doc_id"])
    ) == to_multiset(awkward.select("doc_id"))


def test_deduplication_returns_unmodified_input_rows(awkward):
    deduplicated = to_multiset(drop_near_duplicates(awkward))
    assert (
        set(deduplicated.values()) == {1}
        and deduplicated.keys() < to_multiset(awkward).keys()
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(spark, name):
    assert OPERATORS[name](create_df(spark, DOCUMENT_SCHEMA, [])).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_all_null_row(spark, name):
    assert (
        len(OPERATORS[name](create_df(spark, DOCUMENT_SCHEMA, [(None,) * 4])).collect())
        == 1
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_invalid_utf8_does_not_drop_rows(spark, name):
    # Deliberately malformed UTF-8 containing a fake token.
    invalid_utf8 = (
        b"caf\xe9 \xff token=q7Zp2LxV9mKc4RtB "
        + generate_text(0, 20).encode()
        + b" \xf0\x9f"
    )
    docs = create_df(
        spark,
        DOCUMENT_SCHEMA.replace("text string", "text binary"),
        [(1, invalid_utf8, "aa", "s")],
    )
    assert (
        len(
            OPERATORS[name](docs.withColumn("text", col("text").cast("string")))
            .drop("text")
            .collect()
        )
        == 1
    )


def test_python_batch_size_is_bounded_for_long_texts(spark):
    docs = spark.range(40, numPartitions=1).select(
        lpad(col("id").cast("string"), 2**20, "x").alias("text")
    )
    batch_sizes_df = with_computed_columns(
        docs, lambda texts: {"n": [len(texts)] * len(texts)}, "n int", block_bytes=2**40
    )
    assert batch_sizes_df.agg(F.max("n")).first()[0] <= 9


@pytest.mark.parametrize("name", ["lines", "mixing", "surrogates", "shards"])
def test_plans_have_no_python_udfs_or_cross_joins(awkward, monkeypatch, name):
    captured_dfs = []
    original_materialize = Scratch.materialize

    def spy_materialize(scratch, df, label):
        captured_dfs.append(df)
        return original_materialize(scratch, df, label)

    monkeypatch.setattr(Scratch, "materialize", spy_materialize)
    captured_dfs.append(OPERATORS[name](awkward))
    plans = "".join(
        df._jdf.queryExecution().optimizedPlan().toString() for df in captured_dfs
    )
    assert (
        len(captured_dfs) > 2
        and [
            keyword
            for keyword in ("Python", "Pandas", "Arrow", "Cross")
            if keyword in plans
        ]
        == []
    )
