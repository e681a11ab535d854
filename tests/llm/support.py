"""DataFrame builders and helpers for the corpus tests. All texts in these tests are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One  two",
    "12 34 ?!",
    "é è 中文 😀 \x00 \x1c İ ΟΔΟΣ é",
    "line\nline\n \n \nline\r\n",
    "x" * 30_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "rank",
    "slice",
    "count",
    "kept",
    "node",
    "component",
    "_salt",
    "a.b",
    "piece",
]


def table(spark, rows: Iterable[tuple], schema_ddl: str):
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark, texts: Iterable[str | None]):
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *[f"map('{name}', 1) as `{name}`" for name in CONFLICTING_COLUMNS]
    )


def evaluate_per_text(spark, texts, column) -> list:
    return [
        row[1]
        for row in sorted(documents(spark, texts).select("doc_id", column).collect())
    ]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    case_map = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(case_map))


def random_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ri vo"
) -> str:
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def assert_agrees_with_sql(result_df, sql: str, data_dir: str) -> None:
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(sql)
        actual = result_df.select(*expected.columns).collect()
        assert sorted(map(tuple, actual)) == sorted(expected.fetchall())


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark, name: str, value):
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
