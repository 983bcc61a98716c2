"""Small test corpora and related helpers. All text here is synthetic."""

import random
import re

import duckdb
import pyarrow.parquet as pq

from tests.support import create_df, collect_records

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = {code: code + 32 for code in range(65, 91)}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words\n",
    "\nÉCOLE fermée İ ẞ \x1c\x85  x",
    "NUL \x00 and 🙂 between 日本語 words",
    "12 345 !!",
]


def tokenize_on_whitespace(text):
    return WORD_PATTERN.findall((text or "").translate(ASCII_LOWER))


def generate_text(seed, n_words, syllables="ka lo mi tu ver sen do ra pi gu ne fa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_documents(spark, texts):
    """Create a documents DataFrame with sequential `doc_id` values starting at 0."""
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def collect_sorted_by_id(df):
    records = collect_records(df)
    assert len({row["doc_id"] for row in records}) == len(records)
    return sorted(records, key=lambda row: row["doc_id"])


def sample(data_dir, table="documents"):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_reference_query(data_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()
