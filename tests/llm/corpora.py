"""Small synthetic corpora for the tests."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from abasto.llm import sql
from tests.support import assert_same_rows

# Names that collide with the operators' internal columns, plus some that are hard to quote.
COLLIDING_COLUMNS = (
    *"text_hash position line key hash_a keeper group row document node set_key weight".split(),
    *"term segment words label start _slice _place".split(),
    "a.b `c`",
)

LONG_TEXT = " ".join(f"w{n * n % 30_011}" + "\n" * (n % 40 == 0) for n in range(60_000))

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\v\f\r"),
    (9004, "one"),
    (9005, "ÀÉÎ İstanbul ΑΣ ß 漢字 🙂 x y\x00z\x1c\x85 é"),
    (9006, "12345 67890 !!!"),
    (9007, LONG_TEXT),
    (9008, "x" * 20_000),
    (9009, "a row that comes twice with the same id"),
    (9009, "a row that comes twice with the same id"),
    (9010, "an id that has two different texts"),
    (9010, "and this is the other one of them"),
    (None, "a row without an id"),
    (None, None),
    (-(2**63), "the smallest id there is"),
]


def corpus(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with ``COLLIDING_COLUMNS`` as extra columns."""
    ids, texts = list(zip(*rows)) or ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extras = {
        name: pa.array(["extra"] * len(ids), pa.string()) for name in COLLIDING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extras)).repartition(partitions)


def collect_checking_passthrough(result_df: DataFrame) -> list:
    """Collect an operator's output and assert that the extra columns passed through unchanged."""
    rows = result_df.collect()
    assert all(row[name] == "extra" for row in rows for name in COLLIDING_COLUMNS)
    return rows


def generate_words(rng: Random, n_words: int) -> list[str]:
    """Generate random words, a third of which are stop words."""
    syllables = ("ka", "lo", "mi", "ren", "tu", "sor", "vi", "del", "pa", "nu")
    return [
        (
            rng.choice(("the", "of", "and", "to"))
            if n % 3 == 0
            else "".join(rng.choices(syllables, k=3))
        )
        for n in range(n_words)
    ]


@cache
def sample_rows(folder: str, table: str = "documents", *columns: str) -> list[tuple]:
    """Read a sample table as tuples, selecting the first two columns by default."""
    arrow_table = pq.read_table(f"{folder}/{table}.parquet")
    return list(
        zip(
            *(
                arrow_table[name].to_pylist()
                for name in columns or arrow_table.column_names[:2]
            )
        )
    )


def assert_matches_sql(result_df: DataFrame, folder: str, name: str) -> None:
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
    expected = connection.sql(sql.load_statement(name))
    assert result_df.columns == list(expected.columns)
    assert_same_rows(result_df.collect(), expected.fetchall())
