"""Compress each document's word shingle set into weighted tokens that preserve pairwise overlap.

Shingles that occur in exactly the same documents are interchangeable, so they are merged into one token weighted by
their count. Shingles unique to one document are only counted. A text and its near duplicate then share a single
token, and the weights of shared tokens still sum to the exact intersection size.

Within a batch, the documents that share a shingle form one group, so even a shingle that occurs in every document
emits one record per batch. Records have the layout ``(group_id, item, n_documents, n_shingles)``, where ``item`` is
a shingle in the first shuffle and a token in the second. If ``n_documents`` is 0, it is a membership record:
``item`` is the key of a document in the group and ``n_shingles`` is the size of that document's shingle set.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, flatten, get, sort_array

from skyframe.llm import arrays
from skyframe.llm.exchange import Bucket, Exchange, ShuffleBatch
from skyframe.llm.rows import KeyedDocuments
from skyframe.llm.words import SECOND_BASE, Words

_SHARED_TOKENS_SCHEMA = "key bigint, n_shingles bigint, tokens array<struct<n_documents: bigint, token: bigint, weight: bigint>>"


def shared_tokens(keyed_docs: KeyedDocuments, length: int) -> DataFrame:
    """Return ``n_shingles`` (set size) and the ``tokens`` shared with other documents, rarest first, per ``key``."""
    shingles = Exchange.send(
        keyed_docs.texts().drop("doc_id"),
        keyed_docs.n_bytes,
        partial(_hash_shingles, length=length),
    )
    tokens_df = (
        shingles.forward(_assign_token_ids)
        .receive(_group_tokens_by_document, _SHARED_TOKENS_SCHEMA)
        .groupBy("key")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            sort_array(flatten(collect_list("tokens"))).alias("tokens"),
        )
    )
    # Deduplicate the tokens: a row duplicated across batches receives them once per batch.
    distinct_tokens = F.filter(
        "tokens", lambda token, i: ~token.eqNullSafe(get("tokens", i - 1))
    )
    return tokens_df.withColumn("tokens", distinct_tokens)


def _hash_shingles(batch: pa.RecordBatch, length: int) -> Iterator[ShuffleBatch]:
    keys, distinct_rows = np.unique(batch["key"].to_numpy(), return_index=True)
    words = Words(pc.ascii_lower(batch["text"].take(distinct_rows)))
    lengths = np.clip(words.counts, 1, length)
    starts = arrays.concat_ranges(words.offsets[:-1], words.counts - lengths + 1)
    doc_idx = words.owner[starts]
    shingles = words.rabin_karp(starts, lengths[doc_idx])
    shuffle_keys = words.rabin_karp(starts, lengths[doc_idx], SECOND_BASE)

    order = arrays.sort_order(shingles, doc_idx)
    order = order[arrays.run_starts(shingles[order], doc_idx[order])]
    set_sizes = np.bincount(doc_idx[order], minlength=len(keys))
    is_shared = arrays.equals_neighbour(shingles[order])
    singleton_idx = np.sort(order[~is_shared])
    order = order[is_shared]
    ones = np.ones(len(singleton_idx), np.uint8)
    yield ShuffleBatch(
        shuffle_keys[singleton_idx],
        [keys[doc_idx[singleton_idx]], shingles[singleton_idx], ones, ones],
    )

    runs = arrays.run_offsets(shingles[order])
    group_ids = _hash_sets(keys[doc_idx[order]], runs)
    counts = np.diff(runs)
    first_idx = order[runs[:-1]]
    records = np.stack([group_ids, shingles[first_idx], counts, np.ones_like(counts)])
    group_order = np.argsort(group_ids)
    yield ShuffleBatch(shuffle_keys[first_idx[group_order]], records[:, group_order])

    unique_idx = group_order[arrays.run_starts(group_ids[group_order])]
    members = np.append(
        np.arange(len(keys)),
        doc_idx[order[arrays.concat_ranges(runs[unique_idx], counts[unique_idx])]],
    )
    group_ids = np.append(keys, np.repeat(group_ids[unique_idx], counts[unique_idx]))
    yield ShuffleBatch(
        group_ids,
        [group_ids, keys[members], np.zeros_like(members), set_sizes[members]],
    )


def _hash_sets(members: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute an order-independent 64-bit hash of each set."""
    return arrays.row_sums(arrays.mix64(members).view(np.int64), offsets)


def _members_and_items(batches: Bucket) -> tuple[np.ndarray, np.ndarray]:
    splits = [
        (batch.compress(batch[2] == 0, axis=1), batch.compress(batch[2] > 0, axis=1))
        for batch in batches
    ]
    return tuple(np.concatenate(parts, axis=1) for parts in zip(*splits))


def _sum_weights(tokens: np.ndarray) -> np.ndarray:
    """Sum the weights per (group id, token) pair and return the records sorted by group id."""
    tokens = tokens[:, np.lexsort(tokens[1::-1])]
    runs = arrays.run_offsets(*tokens[:2])
    return np.vstack([tokens[:3, runs[:-1]], arrays.row_sums(tokens[3], runs)])


def _assign_token_ids(batches: Bucket) -> Iterator[ShuffleBatch]:
    """Replace each shingle with a hash of its set of group ids, dropping shingles unique to one document."""
    members, items = _members_and_items(batches)
    order = arrays.sort_order(items[1], items[0])
    order = order[arrays.equals_neighbour(items[1, order]) | (items[2, order] > 1)]
    items = items[:, order[arrays.run_starts(items[1, order], items[0, order])]]
    runs = arrays.run_offsets(items[1])
    items[1:3] = np.repeat(
        [_hash_sets(items[0], runs), arrays.row_sums(items[2], runs)],
        np.diff(runs),
        axis=1,
    )
    for records in (members, _sum_weights(items.compress(items[2] > 1, axis=1))):
        yield ShuffleBatch(records[0], records)


def _group_tokens_by_document(batches: Bucket) -> Iterator[pa.RecordBatch]:
    (group_ids, keys, _, set_sizes), items = _members_and_items(batches)
    items = _sum_weights(items)
    starts, ends = (
        np.searchsorted(items[0], group_ids, side) for side in ("left", "right")
    )
    _, token, n_documents, weight = items[
        :, arrays.concat_ranges(starts, ends - starts)
    ]
    tokens = arrays.as_structs(n_documents=n_documents, token=token, weight=weight)
    yield pa.record_batch(
        {
            "key": keys,
            "n_shingles": set_sizes,
            "tokens": arrays.as_lists(arrays.lengths_to_offsets(ends - starts), tokens),
        }
    )
