import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import asc_nulls_last

from emberline.llm import hamming
from emberline.llm.components import connected_components
from emberline.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from emberline.llm.queries import read_corpus_table, simhash_groups
from emberline.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    brute_force_components,
    generate_words,
    split_on_whitespace,
)


def reference_simhash(text: str | None) -> int:
    words = split_on_whitespace(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


@pytest.mark.parametrize(
    ("masks", "radius"),
    [
        *[(hamming.covering_masks(radius), radius) for radius in range(4)],
        (hamming.pigeonhole_masks(3, 4), 3),
        (hamming.pigeonhole_masks(3, 6), 3),
    ],
)
def test_masks_guarantee_collision_within_hamming_radius(masks, radius):
    for bits in combinations(range(64), radius):
        difference = sum(1 << bit for bit in bits)
        assert any(not mask & difference for mask in masks)


def test_simhash_matches_reference():
    for text in [*EDGE_CASE_TEXTS, "Two WORDS", "a b c d", "É é É é"]:
        assert simhash((text or "").encode(), 3) == hamming.signed(
            reference_simhash(text)
        )


@pytest.mark.parametrize("broadcast_rows", [0, 1000], ids=["shuffled", "broadcast"])
def test_connected_components_handles_chains_stars_and_cycles(spark, broadcast_rows):
    chain = random.Random(1).sample(range(12), 12)
    edges = [
        *zip(chain, chain[1:]),
        *[(99, n) for n in range(50, 70)],
        (80, 80),
        (81, 82),
        (82, 81),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), broadcast_rows
    )
    expected = (
        dict.fromkeys(range(1, 12), 0)
        | dict.fromkeys([*range(51, 70), 99], 50)
        | {82: 81}
    )
    assert sorted(components_df.collect()) == sorted(expected.items())


def test_unmatched_nodes_are_pruned_only_from_small_buckets(spark):
    # The high 32 bits are the bucket key. Only the last two fingerprints share a bucket and
    # are within Hamming distance 1.
    large_bucket = [3 << 2 * n for n in range(10)]
    small_bucket = [(1 << 32) + low for low in (0xF0, 2, 3)]
    nodes_df = spark.createDataFrame(
        enumerate(large_bucket + small_bucket), "node int, fingerprint long"
    )

    def get_bucket_members(slice_rows: int) -> list[int]:
        members_df = hamming.assign_hamming_buckets(
            nodes_df, [0xFFFFFFFF << 32], 1, slice_rows
        )
        return sorted(row.node for row in members_df.collect())

    assert get_bucket_members(slice_rows=10) == [11, 12]
    assert get_bucket_members(slice_rows=5) == [*range(10), 11, 12]


@pytest.mark.parametrize("searched_whole", [hamming.SLICE_ROWS, 5])
def test_skewed_bucket_groups_match_brute_force(spark, searched_whole):
    rng = random.Random(2)
    varying_bits = rng.sample(range(64), 22)
    fingerprints = [
        sum(1 << bit for bit in rng.sample(varying_bits, rng.randint(1, 5)))
        for _ in range(400)
    ]
    rows = [(node, hamming.signed(bits)) for node, bits in enumerate(fingerprints)]
    nodes_df = spark.createDataFrame(rows, "node int, fingerprint long")
    masks = hamming.covering_masks(2)
    members_df = materialize(
        hamming.assign_hamming_buckets(nodes_df, masks, 2, searched_whole)
    )

    components_df = hamming.connect_members(
        members_df, 2, lambda pairs_df: pairs_df.filter("(a + b) % 3 > 0"), 5
    )
    expected = brute_force_components(
        range(400),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
        and (a + b) % 3 > 0,
    )
    assert dict(components_df.collect()) == {
        node: group_id for node, group_id in expected.items() if node != group_id
    }


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    fingerprints = {doc_id: simhash(text.encode(), 3) % 2**64 for doc_id, text in rows}
    group_ids = brute_force_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    expected = [
        (doc_id, f"{bits:016x}", group_ids[doc_id])
        for doc_id, bits in sorted(fingerprints.items())
    ]
    assert sorted(simhash_groups(spark, sample_dir).collect()) == expected


def test_near_duplicates_are_grouped_transitively(spark):
    words = generate_words(0, 1_500)
    texts = [" ".join(words[3 * n :]) for n in range(60)]
    fingerprints = [simhash(text.encode(), 3) % 2**64 for text in texts]
    group_ids = brute_force_components(
        range(60), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    assert any(
        (fingerprints[n] ^ fingerprints[group_ids[n]]).bit_count() > 2
        for n in group_ids
    )
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, list(enumerate(texts)))
    )
    assert dict(groups_df.drop("fingerprint").collect()) == group_ids


def test_edge_case_rows(spark):
    text, other_text, unique_text = (
        " ".join(generate_words(seed, 80)) for seed in range(3)
    )
    rows = [
        (5, text),
        (5, text),
        (9, text.upper()),
        (9, other_text),
        (None, text),
        (None, unique_text),
    ]
    docs_df = create_documents_df(spark, [*rows, (3, None), (2, ""), (4, " \n")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = (
        deduplicated_df.select("doc_id", "text")
        .orderBy(asc_nulls_last("doc_id"))
        .collect()
    )
    assert actual == [
        (2, ""),
        (5, text),
        (5, text),
        (9, other_text),
        (None, unique_text),
    ]


def test_empty_input(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
