"""Test that the shuffle delivers records to their buckets intact, at a per-record cost independent of corpus size."""

import numpy as np
import pyarrow as pa
import pytest

from skyframe.llm import exchange, jaccard, shingles, substrings
from skyframe.llm.exchange import ShuffleBatch, ShuffleLayout
from tests.llm.corpora import collect_sorted_by_id, replace_random_words, generate_prose

GB, TB = 10**9, 10**12


def sort_by_bucket(batches):
    return iter(
        pa.Table.from_batches(batches).sort_by("bucket").to_batches(max_chunksize=7)
    )


@pytest.mark.parametrize(
    "routing", [ShuffleLayout(5, 1), ShuffleLayout(3, 4), ShuffleLayout(2, 300)]
)
def test_shuffle_delivers_records_exactly_once_and_colocates_equal_keys(routing):
    rng = np.random.default_rng(1)
    batch_specs = [(0, 2), (1, 2), (700, 2**7), (40, 2**20), (900, 2**63)]
    input_batches = [
        np.stack(
            [
                rng.integers(0, 50, n),
                rng.integers(0, bound, n),
                rng.integers(-bound, bound, n),
            ]
        )
        for n, bound in batch_specs
    ]
    blocks = sort_by_bucket(
        routing.to_lanes(ShuffleBatch(records[0], records) for records in input_batches)
    )
    if routing.buckets_per_lane > 1:
        blocks = sort_by_bucket(routing.to_buckets(blocks))
    buckets = [
        np.hstack(list(batches)) for _, batches in exchange._group_by_bucket(blocks)
    ]
    assert sorted(np.hstack(buckets).T.tolist()) == sorted(
        np.hstack(input_batches).T.tolist()
    )
    assert sum(len(set(records[0])) for records in buckets) == 50 and len(buckets) >= 5


@pytest.mark.parametrize(
    "work",
    [
        lambda b: substrings._hash_windows(b, 20),
        lambda b: shingles._hash_shingles(b, 5),
    ],
)
def test_shuffle_block_overhead_stays_bounded_as_corpus_grows(work):
    ids = np.arange(2400)
    texts = [
        " ".join(map(str, range(500 * doc_id, 500 * doc_id + 520))) for doc_id in ids
    ]
    batch = pa.record_batch({"key": ids, "doc_id": ids, "text": texts})
    shuffle_batches = [
        shuffle_batch
        for start in range(0, len(ids), 300)
        for shuffle_batch in work(batch[start : start + 300])
    ]
    bytes_per_record = {}
    for corpus_size in (GB, TB, 100 * TB):
        blocks = next(ShuffleLayout.for_text(corpus_size).to_lanes(shuffle_batches))
        n_records = sum(records.shape[1] for records in exchange._unpack(blocks))
        assert n_records / blocks.num_rows >= 64
        bytes_per_record[corpus_size] = blocks.nbytes / n_records
    assert bytes_per_record[100 * TB] < 1.3 * bytes_per_record[GB]


def test_two_stage_shuffle_matches_single_stage_results(documents, monkeypatch):
    docs_df = documents(
        [
            replace_random_words(generate_prose(seed % 9, 90), seed, seed % 4)
            for seed in range(60)
        ]
    ).repartition(3)
    operators = substrings.remove_repeated_passages, jaccard.link_similar
    expected = [collect_sorted_by_id(operator(docs_df)) for operator in operators]
    monkeypatch.setattr(exchange, "_MOST_LANES", 5)
    assert [
        collect_sorted_by_id(operator(docs_df)) for operator in operators
    ] == expected
