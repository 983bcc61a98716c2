import random

import pytest

from curbstop.llm import jobs, sql
from curbstop.llm.line_dedup import MinimumRun, remove_repeated_lines
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents,
    generate_text,
    run_reference_query,
)
from tests.support import to_multiset, create_df


def reference_line_dedup(texts, minimum):
    """Deduplicate lines by brute force, checking every run of non-blank lines."""
    seen, cleaned = set(), []
    for text in texts:
        lines = text.split("\n")
        non_blank = [
            (line_no, line.strip())
            for line_no, line in enumerate(lines)
            if line.strip()
        ]
        removed = set()
        for start in range(len(non_blank)):
            for end in range(start + 1, len(non_blank) + 1):
                line_numbers, run = zip(*non_blank[start:end])
                if run in seen and (
                    len(run) >= minimum.lines or len("".join(run)) >= minimum.characters
                ):
                    removed.update(line_numbers)
                seen.add(run)
        cleaned.append(
            (
                "\n".join(
                    line for line_no, line in enumerate(lines) if line_no not in removed
                ),
                sorted(removed),
            )
        )
    return cleaned


@pytest.mark.parametrize(
    "minimum", [MinimumRun(1, 99), MinimumRun(3, 9), MinimumRun(5, 99)]
)
def test_removes_only_duplicate_runs_meeting_minimum_length(spark, minimum):
    rng = random.Random(minimum.lines)
    lines = ["a", "b", " a\r", "cc", "dddd", "", " ", "long enough"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 25))) for _ in range(40)]
    rows = collect_sorted_by_id(
        remove_repeated_lines(make_documents(spark, texts).repartition(3), minimum)
    )
    assert [
        (row["text"], row["removed_lines"]) for row in rows
    ] == reference_line_dedup(texts, minimum)
    assert any(row["removed_lines"] for row in rows)


def test_detects_duplicate_run_whose_lines_first_occur_separately(spark):
    passage = generate_text(0, 55)
    texts = [
        "a\n1\nb\n2\nc",
        "x\na\nb\nc",
        "a\nb\n\nc\ny",
        f"{passage}\nb\nc",
        f"head\n{passage}\nfoot",
    ]
    expected = [*texts[:2], "\ny", texts[3], "head\nfoot"]
    assert [
        row["text"]
        for row in collect_sorted_by_id(
            remove_repeated_lines(make_documents(spark, texts))
        )
    ] == expected


def test_handles_long_documents_and_widely_shared_boilerplate(spark):
    long_text = "\n".join(f"line {number}" for number in range(50_000))
    texts = [
        long_text,
        f"first\n{long_text}\nlast",
        *(f"own {number}\nx\ny\nz" for number in range(2000)),
    ]
    expected = [
        long_text,
        "first\nlast",
        texts[2],
        *(f"own {number}" for number in range(1, 2000)),
    ]
    assert [
        row["text"]
        for row in collect_sorted_by_id(
            remove_repeated_lines(make_documents(spark, texts))
        )
    ] == expected


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    block = "a\nb\nc"
    docs = create_df(
        spark,
        "doc_id long, text string",
        [(None, block), (2, block), (2, block), (3, None), (4, "")],
    )
    expected = [(None, ""), (2, block), (2, block), (3, None), (4, "")]
    assert to_multiset(
        remove_repeated_lines(docs).drop("removed_lines")
    ) == to_multiset(expected)


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_reference_query(small_dir, sql.DEDUPLICATED_LINES_SQL)
    assert sum(expected["n_removed_lines"].to_pylist()) > 500
    assert to_multiset(jobs.deduplicated_lines(spark, small_dir)) == to_multiset(
        expected
    )
