import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import repeat

from attemptlake.llm import queries
from attemptlake.llm.sharding import assign_shards, write_shards
from tests.llm.support import get_executed_plan, table, with_conflicting_columns

SIZES = {"hot": 1400, "mid": 900, "small": 70, None: 333, "": 1}


@pytest.fixture(scope="module")
def rows(spark):
    sources = [source for source, size in SIZES.items() for _ in range(size)]
    return table(spark, enumerate(sources), "doc_id long, source string")


def shard_sizes(assignments):
    sizes = Counter(row.shard for row in assignments)
    expected_slots = [
        (shard, slot) for shard, size in sorted(sizes.items()) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in assignments) == expected_slots
    return sizes


def test_every_prefix_preserves_source_proportions(rows):
    assignments = sorted(
        assign_shards(rows, 7).collect(), key=lambda row: (row.shard, row.slot)
    )
    assert set(shard_sizes(assignments).values()) == {386, 387}
    source_counts = Counter()
    for count, row in enumerate(assignments, 1):
        source_counts[row.source] += 1
        for source, size in SIZES.items():
            assert abs(source_counts[source] - count * size / len(assignments)) < 2.5


def test_rows_within_a_source_are_ordered_by_seeded_hash(rows):
    hashed = rows.selectExpr("*", "xxhash64(5, doc_id) as own_draw")
    assignments = assign_shards(hashed, 4, seed=5).orderBy("shard", "slot").collect()
    for source in SIZES:
        hashes = [row.own_draw for row in assignments if row.source == source]
        assert hashes == sorted(hashes)


def test_assignment_depends_on_seed_not_partitioning(rows):
    baseline = set(assign_shards(rows, 4).collect())
    assert set(assign_shards(rows.repartition(5), 4).collect()) == baseline
    assert len(set(assign_shards(rows, 4, seed=1).collect()) & baseline) < 30


def test_single_row_sources_are_distributed_across_all_shards(spark):
    docs = spark.range(4000).selectExpr(
        "id doc_id", "if(id < 2000, 'big', string(id)) source"
    )
    big_source_counts = Counter(
        row.shard for row in assign_shards(docs, 4).collect() if row.source == "big"
    )
    assert all(450 < big_source_counts[shard] < 550 for shard in range(4))


def test_handles_duplicates_nulls_conflicting_columns_and_more_shards_than_rows(spark):
    edge_cases = [
        (1, "a", 9),
        (1, "a", 9),
        (None, "a", 9),
        (None, None, None),
        (2, None, 9),
    ]
    docs = with_conflicting_columns(
        table(spark, edge_cases, "doc_id long, source string, shard int")
    )
    sharded = assign_shards(docs, 16)
    assert sharded.columns == [*docs.drop("shard").columns, "shard", "slot"]
    assignments = sharded.collect()
    assert list(shard_sizes(assignments).values()) == [1] * 5
    assert Counter(row[:2] for row in assignments) == Counter(
        row[:2] for row in edge_cases
    )
    assert assignments[0]["a.b"] == {"a.b": 1}


def test_empty_input_returns_no_rows(rows):
    assert assign_shards(rows.limit(0), 3).collect() == []


def test_part_files_are_written_in_slot_order(rows, tmp_path):
    write_shards(assign_shards(rows, 2), str(tmp_path / "shards"), rows_per_file=500)
    files = sorted(tmp_path.glob("shards/shard=1/part=*/*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert len(files) == 3 and slots == list(range(1352))


def test_query_reports_every_document_without_python_udfs(spark, medium_data):
    result = queries.stratified_shards(spark, medium_data)
    assert not any(
        keyword in get_executed_plan(result)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
    assignments = result.collect()
    assert set(shard_sizes(assignments).values()) == {62, 63}
    assert {row[:4] for row in assignments} == {
        (
            doc["doc_id"],
            len(doc["text"].encode()) + 1,
            zlib.crc32(doc["text"].encode()),
            "rows",
        )
        for doc in pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    }


def test_query_computes_length_and_checksum_from_sharded_output(
    spark, small_data, monkeypatch
):
    def shard_and_double(docs, shards):
        return assign_shards(docs, shards).withColumn("text", repeat("text", 2))

    monkeypatch.setattr(queries.sharding, "assign_shards", shard_and_double)
    docs = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    doubled = {doc["doc_id"]: 2 * doc["text"].encode() for doc in docs}
    assert {
        row[:3] for row in queries.stratified_shards(spark, small_data).collect()
    } == {(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in doubled.items()}
