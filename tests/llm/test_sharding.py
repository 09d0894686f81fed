"""Tests for shard assignment against a global cumulative sum, and shard file round trips."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from clickloom.llm.jobs import shard_manifest
from clickloom.llm.sharding import assign_shards, write_shards
from clickloom.llm.tables import read_corpus
from tests.llm.corpus import create_documents_df
from tests.support import assert_same_rows, physical_plan, read_rows, collect_rows


@pytest.mark.parametrize(
    ("session", "n_shards"), [("spark", 16), ("cramped", 1), ("cramped", 500)]
)
def test_shard_assignment_matches_global_cumulative_sum(
    request, sample, session, n_shards
):
    texts = [
        (row[0], row[1].encode()) for row in sorted(read_rows(sample, "documents"))
    ]
    total = sum(len(text) + 1 for _, text in texts)
    offset = 0
    slots = Counter()
    expected = []
    for doc_id, text in texts:
        size = len(text) + 1
        shard = (2 * offset + size) * n_shards // (2 * total)
        assignment = shard, slots[shard], None, offset
        expected.append((doc_id, size, zlib.crc32(text), "bytes", *assignment))
        slots[shard], offset = slots[shard] + 1, offset + size
    assert_same_rows(
        shard_manifest(request.getfixturevalue(session), sample, n_shards), expected
    )


def test_edge_case_rows_have_contiguous_offsets_and_slots(spark, odd_texts):
    manifest_df = shard_manifest(spark, odd_texts)
    assignments = sorted(
        collect_rows(manifest_df.select("shard", "slot", "byte_offset", "size"))
    )
    assert [row[2] for row in assignments] == [
        0,
        *(row[2] + row[3] for row in assignments[:-1]),
    ]
    counts = Counter(shard for shard, *_ in assignments)
    assert [row[:2] for row in assignments] == [
        (s, slot) for s in counts for slot in range(counts[s])
    ]


@pytest.mark.parametrize("text", ["string(id)", "if(id % 3 = 0, 'same', string(id))"])
def test_duplicate_ids_and_texts_do_not_skew_partitions(spark, text):
    docs_df = spark.range(6000).selectExpr("7L AS doc_id", f"{text} AS text")
    partition_ids, slots = zip(
        *collect_rows(
            assign_shards(docs_df, 1).selectExpr("spark_partition_id()", "slot")
        )
    )
    assert max(Counter(partition_ids).values()) < 1300
    assert sorted(slots) == list(range(6000))


def test_shards_round_trip_in_order_with_one_shuffle(spark, sample, tmp_path):
    sharded_df = assign_shards(read_corpus(spark, sample, "documents"), 4)
    assert physical_plan(sharded_df).count("Exchange") == 1
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written_rows = [
        row[:5] for path in files for row in collect_rows(pq.ParquetFile(path).read())
    ]
    assert written_rows == sorted(read_rows(sample, "documents"))


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="n_shards"):
        assign_shards(create_documents_df(spark, []), 0)
