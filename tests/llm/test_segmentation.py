import random
from functools import cache

import pytest
import sentencepiece

from emberline.llm.pieces import COST_PER_NAT, FALLBACK_PENALTY, Vocabulary
from emberline.llm.queries import (
    PIECE_MODEL,
    read_corpus_table,
    piece_segmentations,
    tokenizer_path,
)
from emberline.llm.segmentation import (
    decode_pieces,
    encode_pieces,
    explode_segmentations,
)
from tests.helpers import group_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df

# Synthetic vocabulary with many score ties. IDs 0 to 255 are reserved for byte tokens.
PIECES = {
    " ": -2,
    "a": -1,
    "b": -1.5,
    "ab": -2.5,
    " a": -2,
    "ba": -2,
    "aba": -3,
    "  ": -3,
    "éa": -4,
}


def build_tiny_vocabulary(pieces: dict[str, float]) -> Vocabulary:
    surfaces = [bytes([byte]) for byte in range(256)] + [
        piece.encode() for piece in pieces
    ]
    return Vocabulary(surfaces, dict(enumerate(pieces.values(), 256)), range(256))


def all_segmentations(text: str, pieces: dict[str, float]) -> dict[tuple, float]:
    fallback_score = min(pieces.values()) - FALLBACK_PENALTY

    @cache
    def segment_suffix(suffix: str) -> dict[tuple, float]:
        if not suffix:
            return {(): 0}
        edges = [
            ((n,), p, pieces[p])
            for n, p in enumerate(pieces, 256)
            if suffix.startswith(p)
        ]
        if suffix[0] not in pieces:
            edges.append(
                (
                    tuple(suffix[0].encode()),
                    suffix[0],
                    fallback_score * len(suffix[0].encode()),
                )
            )
        return {
            ids + tail_ids: score + tail_score
            for ids, surface, score in edges
            for tail_ids, tail_score in segment_suffix(suffix[len(surface) :]).items()
        }

    return segment_suffix(text and f" {text}")


@pytest.mark.parametrize(
    "pieces", [PIECES, PIECES | {"a b": -2}], ids=["words", "phrases"]
)
@pytest.mark.parametrize("n_best", [1, 3, 12])
def test_n_best_segmentations_match_brute_force(spark, pieces, n_best):
    rng = random.Random(6)
    texts = ["".join(rng.choices("aaabb  é", k=rng.randint(0, 14))) for _ in range(150)]
    encoded_df = encode_pieces(
        create_documents_df(spark, list(enumerate(texts))),
        build_tiny_vocabulary(pieces),
        n_best,
    )
    rows_by_doc = group_by_key(
        sorted(
            explode_segmentations(encoded_df)
            .select("doc_id", "rank", "ids", "score")
            .collect()
        )
    )
    for doc_id, text in enumerate(texts):
        reference_scores = all_segmentations(text, pieces)
        scores = [row.score for row in rows_by_doc[doc_id]]
        assert scores == sorted(reference_scores.values(), reverse=True)[:n_best]
        assert scores == [
            reference_scores[ids]
            for ids in dict.fromkeys(tuple(r.ids) for r in rows_by_doc[doc_id])
        ]


def test_tie_breaking_is_independent_of_other_rows(spark):
    rows = [
        (n, text) for n, text in enumerate(["ba abab", "ab ab aba abab ab", "b ab"])
    ]
    results = [
        encode_pieces(
            create_documents_df(spark, batch).coalesce(1),
            build_tiny_vocabulary(PIECES),
            6,
        )
        .filter("doc_id = 1")
        .collect()
        for batch in (rows, rows[1:2])
    ]
    assert results[0] == results[1]


def test_sentencepiece_decodes_all_sample_segmentations(spark, small_dir, vocabulary):
    processor = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(PIECE_MODEL)
    )
    docs_df = read_corpus_table(spark, small_dir, "documents")
    rows = (
        explode_segmentations(piece_segmentations(spark, small_dir))
        .join(docs_df, "doc_id")
        .collect()
    )
    assert len(rows) > 3.9 * docs_df.count()
    assert all(row.round_trip and processor.decode(row.ids) == row.text for row in rows)
    # SentencePiece's BPE encoding is one path through the lattice, so it cannot outscore the best path.
    for row in rows:
        bpe_score = -vocabulary.costs[processor.encode(row.text)].sum() / COST_PER_NAT
        assert row.rank > 1 or row.score >= bpe_score


def test_edge_case_texts_round_trip(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, "  two  spaces  ", "<s> <0x41> <unk>", "one"]
    encoded_df = encode_pieces(
        create_documents_df(spark, [(None, text) for text in texts]), vocabulary
    )
    actual = decode_pieces(explode_segmentations(encoded_df), vocabulary).collect()
    assert all(row.round_trip and row.decoded == (row.text or "") for row in actual)
    assert [(row.ids, row.score) for row in actual if not row.text] == [([], 0)] * 2


def test_encodes_only_null_and_empty_texts(spark, vocabulary):
    encoded_df = encode_pieces(
        create_documents_df(spark, [(0, None), (1, "")]), vocabulary
    )
    assert encoded_df.select("ids", "runners_up").collect() == [([], [])] * 2


def test_decodes_edge_case_ids(spark, vocabulary):
    letter_id, invalid_utf8_id = (int(vocabulary.byte_ids[byte]) for byte in b"A\xff")
    id_lists = [None, [], [1, letter_id, None, -5, 10**6, 2], [invalid_utf8_id]]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).coalesce(1)
    decoded = [row.decoded for row in decode_pieces(ids_df, vocabulary).collect()]
    assert decoded == [None, "", "A", "�"]


def test_empty_input(spark, vocabulary):
    assert encode_pieces(create_documents_df(spark, []), vocabulary).collect() == []
