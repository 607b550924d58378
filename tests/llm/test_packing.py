"""Test sequence packing against brute-force sum-of-squares bin packing and with round-trip checks."""

import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from skyframe.llm import packing, queries, token_ids
from skyframe.llm.packing import Piece, fill_windows
from skyframe.llm.tables import tokenizer_path
from skyframe.llm.vocabulary import TokenizerFile
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose, generate_fuzz_texts
from tests.support import read_rows

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def get_reference_token_ids(texts, tokenizer_name=BYTE_LEVEL_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def make_blank_documents(lengths):
    return [
        Piece(doc_id, length, 0, length, memoryview(bytes(4 * length)))
        for doc_id, length in enumerate(lengths)
    ]


def brute_force_best_fit(lengths, window):
    """Return the document IDs in each window. Ties between equally full windows go to the most recently updated."""
    windows = []

    def count_tokens(doc_ids):
        return sum(lengths[doc_id] for doc_id in doc_ids)

    def simulate_placement(doc_id, target):
        return [doc_ids for doc_ids in windows if doc_ids is not target] + [
            [*target, doc_id]
        ]

    def sum_of_squares(trial_windows):
        return sum(
            count**2
            for n_tokens, count in Counter(map(count_tokens, trial_windows)).items()
            if n_tokens < window
        )

    for doc_id, length in enumerate(lengths):
        candidates = [
            doc_ids
            for doc_ids in [*reversed(windows), []]
            if count_tokens(doc_ids) + length <= window
        ]
        best = min(
            candidates,
            key=lambda doc_ids: (
                sum_of_squares(simulate_placement(doc_id, doc_ids)),
                -count_tokens(doc_ids),
            ),
        )
        windows = simulate_placement(doc_id, best)
    return windows


@pytest.mark.parametrize(
    ("window", "longest"), [(1, 1), (2, 2), (10, 10), (16, 7), (31, 25)]
)
def test_each_placement_minimises_sum_of_squares(window, longest):
    lengths = random.Random(window).choices(range(1, longest + 1), k=200)
    packed = fill_windows(
        make_blank_documents(lengths), window, top_up=False, most_open=1000
    )
    window_doc_ids = [[piece.doc_id for piece in pieces] for pieces in packed]
    assert sorted(window_doc_ids) == sorted(brute_force_best_fit(lengths, window))


def test_open_window_count_is_bounded_when_no_documents_fit_together():
    doc_iter = iter(make_blank_documents([60] * 1000))
    sequences = fill_windows(doc_iter, 100, top_up=True, most_open=49)
    first = next(sequences)
    assert doc_iter.__length_hint__() == 950
    assert [
        sum(piece.length for piece in pieces) for pieces in [first, *sequences]
    ] == [100] * 600


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_batch_encoding_matches_reference_tokenizer(name):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(4, 1500),
        generate_prose(1, 3000),
        "Ärger école ПРИВЕТ " + "a" * 32,
    ]
    offsets, ids = token_ids.encode(
        TokenizerFile(tokenizer_path(name)), pa.array(texts)
    )
    assert [
        chunk.tolist() for chunk in np.split(ids, offsets[1:-1])
    ] == get_reference_token_ids(texts, name)


@pytest.mark.parametrize("top_up", [True, False])
def test_packed_sequences_round_trip_to_document_tokens(documents, top_up):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(seed, seed % 40) for seed in range(150)),
        generate_prose(1, 50_000),
        " a" * 47,
        " a" * 95,
    ]
    docs_df = documents(texts).withColumns(
        {name: lit("mine") for name in ("turn", "pieces", "sequence_id")}
    )
    settings = {"window": 48, "end_id": 7, "pad_id": 9, "top_up": top_up}
    sequences = (
        packing.pack(
            docs_df.repartition(3), tokenizer_path(BYTE_LEVEL_TOKENIZER), **settings
        )
        .toArrow()
        .to_pylist()
    )
    pieces_by_doc = defaultdict(dict)
    for sequence in sequences:
        ids, n_tokens, offset = (
            np.frombuffer(sequence["token_ids"], "<u4").tolist(),
            sequence["n_tokens"],
            0,
        )
        for piece in sequence["pieces"]:
            assert piece["offset"] == offset and piece["length"] > 0
            offset += piece["length"]
            pieces_by_doc[piece["doc_id"], piece["doc_tokens"]][piece["start"]] = ids[
                piece["offset"] : offset
            ]
        assert offset == n_tokens <= 48 and ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [9] * (48 - n_tokens)
        )
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)

    expected = [[*ids, 7] for ids in get_reference_token_ids(texts)]
    assert sum(sequence["n_tokens"] for sequence in sequences) == sum(
        map(len, expected)
    )
    for doc_id, ids in enumerate(expected):
        pieces = sorted(pieces_by_doc[doc_id, len(ids)].items())
        assert all(ids[start : start + len(chunk)] == chunk for start, chunk in pieces)
        assert [token for _, chunk in pieces for token in chunk] == ids
        assert top_up or len(pieces) == -(-len(ids) // 48)
    assert not top_up or sum(sequence["n_tokens"] < 48 for sequence in sequences) <= 3


def test_pack_is_order_independent_and_handles_null_ids_duplicates_and_empty_input(
    documents,
):
    rows = [(1, "a b c"), (1, "a b c"), (1, "other"), (None, "a b"), (None, None)]
    rows += [(seed, generate_prose(seed, seed)) for seed in range(2, 30)]
    forward_result, reversed_result, empty_result = (
        packing.pack(
            documents(input_rows).coalesce(1),
            tokenizer_path(BYTE_LEVEL_TOKENIZER),
            window=20,
        ).collect()
        for input_rows in (rows, rows[::-1], [])
    )
    doc_counts = Counter(
        piece.doc_id
        for sequence in forward_result
        for piece in sequence.pieces
        if piece.start == 0
    )
    assert (
        (doc_counts[1], doc_counts[None]) == (3, 2)
        and forward_result == reversed_result
        and empty_result == []
    )


def test_report_lists_piece_checksums_without_shuffle(spark, sample_dir, capsys):
    rows = read_rows(sample_dir, "documents")
    expected = {
        row["doc_id"]: [*ids, 0]
        for row, ids in zip(rows, get_reference_token_ids(row["text"] for row in rows))
    }
    report_df = queries.packed_sequences(spark, sample_dir)
    pieces = report_df.collect()
    for piece in pieces:
        ids = expected[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(struct.pack(f"<{piece.length}I", *ids))
        assert piece.doc_tokens == len(expected[piece.doc_id])
    n_tokens = sum(map(len, expected.values()))
    assert sum(piece.length for piece in pieces) == n_tokens
    assert len({piece.sequence_id for piece in pieces}) == -(-n_tokens // 1024)
    report_df.explain()
    assert "Exchange" not in capsys.readouterr().out
