import random
import zlib
from collections import Counter

import numpy as np

from emberline.llm.__main__ import main
from emberline.llm.queries import read_corpus_table, shard_assignments
from emberline.llm.sharding import (
    jump_hash,
    find_rows_to_move,
    build_shard_manifest,
    write_shards,
)
from tests.helpers import group_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows: list) -> None:
    for shard_rows in group_by_key([(row.shard, row.slot) for row in rows]).values():
        assert sorted(slot for _, slot in shard_rows) == list(range(len(shard_rows)))


def test_vectorized_jump_hash_matches_scalar_reference():
    keys = [0, 1, 2**64 - 1, *(random.Random(n).getrandbits(64) for n in range(300))]
    for num_shards in (1, 2, 40, 2**31 - 1):
        assert jump_hash(np.array(keys, np.uint64), num_shards).tolist() == [
            reference_jump_hash(k, num_shards) for k in keys
        ]


def test_resharding_moves_proportional_share_to_new_shards_only(spark):
    moves = find_rows_to_move(spark.range(50_000).toDF("doc_id"), 40, 50).collect()
    moves_per_shard = Counter(row.new_shard for row in moves)
    assert sorted(moves_per_shard) == list(range(40, 50))
    assert all(880 < n < 1120 for n in moves_per_shard.values())


def test_sample_document_shard_assignments(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    rows = shard_assignments(spark, sample_dir).join(docs_df, "doc_id").collect()
    assert len(rows) == docs_df.count() and {row.shard for row in rows} == set(
        range(40)
    )
    assert_contiguous_slots(rows)
    for row in rows:
        text_bytes = row.text.encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
            "key",
        )
        assert row.grown_shard in (row.shard, 40)


def test_query_runs_from_cli(spark, small_dir, tmp_path):
    main(["shard_assignments", small_dir, str(tmp_path / "out")])
    rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert len(rows) == read_corpus_table(spark, small_dir, "documents").count()


def test_edge_case_rows(spark, either_plan):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "no id")] * 30,
        *[(n % 20, "again") for n in range(100)],
    ]
    manifest = build_shard_manifest(create_documents_df(spark, rows), 3).collect()
    assert (
        len(manifest) == len(rows)
        and len({(row.doc_id, row.shard) for row in manifest}) == 21
    )
    assert (0, 16, 0) in {row[:3] for row in manifest}
    assert_contiguous_slots(manifest)


def test_written_shards_match_manifest(spark, tmp_path):
    docs_df = create_documents_df(spark, [(n, "text") for n in range(50)])
    written_df = write_shards(docs_df, str(tmp_path / "shards"), 4)
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 4
    assignments = [
        sorted(df.select("doc_id", "shard").collect())
        for df in (written_df, build_shard_manifest(docs_df, 4))
    ]
    assert assignments[0] == assignments[1]


def test_empty_input(spark):
    assert build_shard_manifest(create_documents_df(spark, []), 40).collect() == []
