"""Test documents and helpers for the corpus operators. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.operators.frames import literal_table
from staymart.sql_specs import get_spec_sql

Document = tuple[int | None, str | None]


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def edge_case_documents() -> list[Document]:
    """Return null, empty, blank, non-ASCII and very long texts, null and duplicate ids, and duplicate rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (
            9004,
            "ÄÖ İstanbul ΟΔΟΣ e\u0301\u00a0no-break\u2028line 😀 \x00 \x1c 日本語\nIt's 42!",
        ),
        (9005, random_text(9005, 40_000)),
        (9006, "x" * 70_000),
        (9007, random_text(9007, 60)),
        (9007, random_text(9007, 60)),
        (9008, random_text(9008, 60)),
        (9008, random_text(9009, 60)),
        (None, random_text(9010, 60)),
        (None, random_text(9011, 3)),
        (None, None),
        (-(2**63), "One"),
        (2**63 - 1, "one"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Document], *conflicting_columns: str
) -> DataFrame:
    """Build a multi-partition DataFrame, adding a column with a dotted name and each of `conflicting_columns`."""
    df = literal_table(spark, rows, "doc_id bigint, text string").repartition(3)
    return df.withColumns(
        {name: F.lit("extra") for name in ("odd.name", *conflicting_columns)}
    )


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset for order-independent comparisons."""
    return Counter(map(tuple, df.select(*columns).collect()))


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named reference query in DuckDB over the text tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark", "conversations"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(get_spec_sql(query_name)).to_arrow_table()
