"""Synthetic documents and helpers for building test DataFrames and collecting results."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.compare import collect_rows

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row key words size lot kept node start token count origin spans rank copies a.b".split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate sentences of random words. Different seeds produce texts with no shared passages."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices("aeioulnrst", k=rng.randint(3, 7))) for _ in range(n_words)
    )
    return " ".join(
        word + "." * (i % 10 == 9 or i == n_words - 1)
        for i, word in enumerate(random_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE ",
    "  two  words\n\n",
    "tab\tfeed\x0cnul\x00unit\x1fseparated",
    "ÉCOLE İstanbul ΟΔΟΣ Straße 😀 漢字 no break wide　 space  \u0085 line ▁ mark▁ ▁▁x",
    "it's  we'll \n \n 12345 <|endoftext|>  <|endoftext|>x <s> </s> end\r\n ",
    # These credentials are fake.
    f"😀 API_KEY: '{'0f' * 20}' token=short AKIA{'X' * 16} secret = {'a1' * 15}",
    "x" * 50_000,
    "la " * 400,
    "same line\nother line\nsame line\n\n\nsame line\r\n" + generate_text(40, 1),
    generate_text(30_000, 2),
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from `(doc_id, text[, source])` rows, adding columns to test for name collisions."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("own")))
    )


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    rows = collect_rows(df)
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row.pop("doc_id"): row for row in rows}


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    rows = (tuple(row) for row in df.select(*columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_reference_query(corpus_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.register(name, pq.read_table(f"{corpus_dir}/{name}.parquet"))
        result = conn.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
