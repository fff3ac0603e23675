"""Detect near-duplicate documents using SimHash and covering locality-sensitive hashing."""

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from emberline.llm.batches import map_text_batches
from emberline.llm.hamming import (
    assign_hamming_buckets,
    connect_members,
    covering_masks,
)
from emberline.llm.text import document_key, anti_join_keys
from emberline.llm.workspace import Workspace
from emberline.operators.lookup import join_lookup

# Match Spark's xxhash64 seed so that fingerprints can be reproduced in SQL.
HASH_SEED = 42


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the text's SimHash as a signed long: the bits set in over half of its shingle hashes.

    ASCII letters are lowercased, and duplicate shingles are each counted. Text with fewer than
    `shingle_words` words forms a single shingle, and text with no words has a fingerprint of zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return only the id, `fingerprint` (a long) and `component_id` for each row.

    Documents match if their fingerprints differ in at most `radius` bits; no such match is missed.
    `component_id` is the minimum id in the document's connected component, including its own. Texts
    that are null or have no words get a fingerprint of zero and are matched as usual. Rows with a
    null id are also matched, but `component_id` is only null if every id in the component is null.
    Duplicate rows are all returned with the same result.
    """
    return _assign_components(docs, shingle_words, radius, id_col, text_col).select(
        col("document.id").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows whose id equals their `component_id` from `find_near_duplicate_groups`."""
    components = _assign_components(docs, shingle_words, radius, id_col, text_col)
    duplicate_keys = components.filter("NOT document.id <=> component_id").select(
        "document"
    )
    stored_keys = Workspace(docs.sparkSession).store("near-copies", duplicate_keys)
    return anti_join_keys(docs, document_key(id_col, text_col), stored_keys)


def _assign_components(
    docs: DataFrame, shingle_words: int, radius: int, id_col: str, text_col: str
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle must hold at least one word")
    masks = covering_masks(radius)
    workspace = Workspace(docs.sparkSession)
    keyed_docs = docs.select(document_key(id_col, text_col), text_col).toDF(
        "document", "text"
    )

    def hash_batch(texts: list[bytes]) -> list[list[int]]:
        return [[simhash(text, shingle_words) for text in texts]]

    hashed_docs = map_text_batches(keyed_docs, "text", hash_batch, "fingerprint long")
    fingerprints = workspace.store("fingerprints", hashed_docs.drop("text"))

    # Deduplicate to one node per fingerprint. Nodes sort by their minimum id, nulls last.
    min_id = F.min("document.id")
    node = struct(min_id.isNull().alias("has_no_id"), min_id.alias("id"), "fingerprint")
    nodes = workspace.store(
        "nodes", fingerprints.groupBy("fingerprint").agg(node.alias("node"))
    )
    members = workspace.store("members", assign_hamming_buckets(nodes, masks, radius))
    component_ids = join_lookup(
        nodes, connect_members(members, radius), ["node"], "left"
    ).select("fingerprint", coalesce("component", "node")["id"].alias("component_id"))
    workspace.drop("members")
    return fingerprints.join(component_ids, "fingerprint")
