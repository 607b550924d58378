"""Exact Jaccard similarity self-join on documents' word shingles, using count-vector R-trees.

1. ``shingles`` reduces each set to its weighted shared tokens. Documents with too few shared shingles are pruned.
2. Documents with the same size and tokens, such as duplicates or a template with a serial number, form one
   equivalence class.
3. An R-tree must fit in one task, so classes are grouped into neighbourhoods (blocking). Similar sets share one of
   their rarest tokens, and all classes with the same rare token go to the same neighbourhood, so no link is missed.
4. Large neighbourhoods are split into tiles. Each tile's count vectors are indexed in an R-tree, which that tile and
   every later one query in separate tasks. Candidate pairs that pass the bound are verified on their tokens.

Connected components do not need every link. Each tile is therefore first compared only with itself and a pivot tile,
and then only the classes outside their neighbourhood's largest component are compared with all others. This takes
linear time for a group of near-duplicates. Counting or listing its links takes quadratic time, distributed across the
cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from skyframe.llm import arrays, components, exchange
from skyframe.llm.count_tree import CountTree, count_vectors, is_similar
from skyframe.llm.rows import KeyedDocuments, attach, temp_column_name
from skyframe.llm.shingles import shared_tokens
from skyframe.operators.relational import computed_once, look_up
from skyframe.workspace import materialize

_TILE_CLASSES, _TILE_TOKENS = 512, 1 << 19
_FIRST_QUERIES, _QUERIES_AT_ONCE = 8, 64


def link_similar(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    count_links: bool = False,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer than ``shingle_words`` words
    forms a single shingle. Shingles are compared by fingerprints of at least 64 bits.

    Adds ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the document's connected component. With
    ``count_links``, also adds ``n_links``, the number of other documents linked directly.

    A null text or one without words has no shingles and no links. Long texts are not truncated, and the threshold is
    inclusive. Rows with the same id and text count as one document and get the same result; different texts with the
    same id are separate documents. A component whose ids are all null has a null id. Empty input produces no rows.
    """
    join = _SimilarityJoin.of(documents, shingle_words, threshold)
    return join.keyed.attach(join.outcomes(count_links).drop("is_first"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Deduplicate by keeping the row with the smallest ``doc_id`` in each component found by ``link_similar``.

    Null ids sort last. Among rows with the same id and text, an arbitrary one is kept. The schema is unchanged.
    """
    join = _SimilarityJoin.of(documents, shingle_words, threshold)
    key_col = join.keyed.key
    flag_col = temp_column_name()
    duplicates = materialize(
        join.outcomes().filter("NOT is_first").select("key", lit(True).alias(flag_col))
    )
    deduplicated = attach(join.keyed.rows, duplicates, key=col(key_col)).filter(
        isnull(flag_col)
    )
    return (
        deduplicated.dropDuplicates([key_col])
        if join.keyed.ids_repeat
        else deduplicated
    ).drop(key_col, flag_col)


def similar_pairs(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> tuple[DataFrame, DataFrame]:
    """Return the links of ``link_similar`` as class members and linked class pairs, without expanding duplicates.

    Members are the documents with ``n_shingles`` and ``class_id``, which is null if no link is possible. Each pair
    appears once, with ``left``, ``right`` and ``similarity``. A self-pair means the class's members link to each other.
    """
    join = _SimilarityJoin.of(documents, shingle_words, threshold)
    ratio = join.threshold

    def find_pairs(cell: pa.Table) -> pa.Table:
        left, right, overlap = map(np.concatenate, zip(*_verified_pairs(cell, ratio)))
        ids = cell["class_id"].to_numpy()
        sizes = cell["n_shingles"].to_numpy()
        similarity = overlap / (sizes[left] + sizes[right] - overlap)
        return pa.table(
            {"left": ids[left], "right": ids[right], "similarity": similarity}
        )

    cross_pairs = _cells(join.tiles()[0], _all_tiles()).applyInArrow(
        find_pairs, "left bigint, right bigint, similarity double"
    )
    self_pairs = join.classes.filter("linked_within").selectExpr(
        "class_id AS left",
        "class_id AS right",
        "n_shared / (2 * n_shingles - n_shared) AS similarity",
    )
    return join.keyed.attach(
        join.sets.select("key", "n_shingles", "class_id")
    ), cross_pairs.unionByName(self_pairs)


@dataclass(frozen=True)
class _SimilarityJoin:
    """Materialized tables for a similarity join: ``sets`` has one row per document, and ``classes`` one per class."""

    keyed: KeyedDocuments
    threshold: Fraction
    sets: DataFrame
    classes: DataFrame

    @classmethod
    def of(
        cls, documents: DataFrame, shingle_words: int, threshold: float
    ) -> _SimilarityJoin:
        ratio = Fraction(threshold).limit_denominator(10**6)
        if shingle_words < 1 or not 0 < ratio <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )
        keyed = KeyedDocuments.of(documents)
        n_shared = aggregate(
            "tokens.weight", lit(0).cast("long"), lambda acc, weight: acc + weight
        )
        sets = computed_once(shared_tokens(keyed, shingle_words), n_shared=n_shared)
        is_candidate = (col("n_shared") > 0) & is_similar(
            col("n_shared"), expr("n_shingles + n_shared"), ratio
        )
        candidate_cols = {
            "class_id": xxhash64("n_shingles", "tokens"),
            "tokens": col("tokens"),
        }
        sets = exchange.materialize_and_cleanup(
            sets.withColumns(
                {
                    name: when(is_candidate, value)
                    for name, value in candidate_cols.items()
                }
            )
        )

        class_aggs = [
            any_value(name).alias(name) for name in ("n_shingles", "n_shared", "tokens")
        ]
        classes = (
            sets.filter("class_id IS NOT NULL")
            .groupBy("class_id")
            .agg(count("*").alias("n_members"), *class_aggs)
        )
        has_internal_links = (col("n_members") > 1) & is_similar(
            col("n_shared"), 2 * col("n_shingles"), ratio
        )
        return cls(
            keyed,
            ratio,
            sets,
            materialize(classes.withColumn("linked_within", has_internal_links)),
        )

    def neighbourhoods(self) -> DataFrame:
        """Return the ``neighbourhoods`` of each ``class_id``, based on its rare tokens.

        This is prefix filtering: a similar set can miss at most ``max_missing`` of a class's shared shingles, so it
        must contain one of the rarest tokens whose combined weight exceeds that. Any mapping from tokens to
        neighbourhoods gives exact results. Mapping each token to its class with the most rare tokens concentrates a
        group of near-duplicates in a few neighbourhoods, which limits replication.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        max_missing = (
            f"(n_shared * {denominator} - n_shingles * {numerator}) DIV {denominator}"
        )
        n_rare = expr(f"""aggregate(
            tokens, named_struct('weight', 0L, 'n', 0),
            (seen, t) -> named_struct('weight', seen.weight + t.weight, 'n', seen.n + int(seen.weight <= {max_missing})),
            total -> total.n)""")
        rare_tokens = computed_once(self.classes, n_rare=n_rare).select(
            "class_id",
            "n_rare",
            explode(F.slice("tokens.token", 1, "n_rare")).alias("token"),
        )
        token_neighbourhoods = rare_tokens.groupBy("token").agg(
            F.max(struct("n_rare", "class_id"))["class_id"].alias("name"),
            count("*").alias("n_classes"),
        )
        assignments = look_up(
            rare_tokens, token_neighbourhoods.filter("n_classes > 1"), ["token"]
        )
        return assignments.groupBy("class_id").agg(
            collect_set("name").alias("neighbourhoods")
        )

    def tiles(self) -> tuple[DataFrame, bool]:
        """Return each class's ``tile`` and ``n_tiles`` per ``neighbourhood``, and whether any neighbourhood was split.

        Tile 0 also gets the class with the highest fraction of shared shingles, as it is most likely to match others.
        """
        assignments = materialize(self.classes.join(self.neighbourhoods(), "class_id"))
        assignments = assignments.withColumn("neighbourhood", explode("neighbourhoods"))
        centre = F.max(struct(expr("n_shared / n_shingles"), "class_id"))[
            "class_id"
        ].alias("centre")
        sizes = assignments.groupBy("neighbourhood").agg(
            ceil(_load() / _TILE_TOKENS).alias("n_tiles"), centre
        )
        oversized = materialize(sizes.filter("n_tiles > 1"))
        assignments = look_up(assignments, oversized, ["neighbourhood"], "left").fillna(
            {"n_tiles": 1}
        )
        tile = when(col("class_id") == col("centre"), 0).otherwise(
            pmod("class_id", "n_tiles")
        )
        return (
            assignments.withColumns({"tile": tile, "root": col("class_id")}),
            not oversized.isEmpty(),
        )

    def search(self, count_links: bool) -> tuple[DataFrame, DataFrame]:
        """Return the spanning forests of all cells that need searching, and the ``root`` of each linked class."""
        threshold, (tiled, has_oversized) = self.threshold, self.tiles()

        def build_forests(cells: GroupedData) -> DataFrame:
            schema = "class_id bigint, near bigint, n_links bigint"
            return materialize(
                cells.applyInArrow(
                    lambda cell: _build_spanning_forest(cell, threshold, count_links),
                    schema,
                )
            )

        first_pass_partners = when(col("tile") == 0, _all_tiles()).otherwise(
            array(lit(0), "tile")
        )
        forests = build_forests(
            _cells(tiled, _all_tiles() if count_links else first_pass_partners)
        )
        roots = components.lowest_connected(forests.select("class_id", "near"))
        if has_oversized and not count_links:
            residual = build_forests(
                _group_residual_cells(_with_roots(tiled.filter("n_tiles > 2"), roots))
            )
            if not residual.isEmpty():
                return forests.union(residual), components.lowest_connected(
                    roots.union(residual.drop("n_links"))
                )
        return forests, roots

    def outcomes(self, count_links: bool = False) -> DataFrame:
        """Return ``n_shingles``, ``component_id``, ``is_first`` in its component and optional ``n_links`` per ``key``."""
        forests, roots = self.search(count_links)
        linked_classes = (
            _with_roots(self.classes, roots)
            .join(
                forests.groupBy("class_id").agg(F.sum("n_links").alias("outside")),
                "class_id",
                "left",
            )
            .selectExpr(
                "class_id",
                "root",
                "coalesce(outside, 0) + if(linked_within, n_members - 1, 0) AS n_links",
            )
            .filter("n_links > 0")
        )
        ids = self.keyed.texts().select("key", "doc_id").distinct()
        documents = materialize(
            self.sets.select("key", "n_shingles", "class_id").join(ids, "key")
        )
        members = look_up(
            documents.filter("class_id IS NOT NULL"), linked_classes, ["class_id"]
        )
        representatives = members.groupBy("root").agg(
            F.min(struct(isnull("doc_id"), "doc_id", "key")).alias("first")
        )
        members = look_up(members, representatives, ["root"]).select(
            "key", "n_links", "first"
        )
        results = documents.join(members, "key", "left").selectExpr(
            "key",
            "n_shingles",
            "coalesce(first.doc_id, doc_id) AS component_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(first.key = key, true) AS is_first",
        )
        return results if count_links else results.drop("n_links")


def _load() -> Column:
    """Return an aggregate expression for the tile capacity, in tokens, that a group of classes uses."""
    return F.sum(greatest(size("tokens"), lit(_TILE_TOKENS // _TILE_CLASSES)))


def _all_tiles() -> Column:
    return sequence(lit(0), col("n_tiles") - 1)


def _cells(tiled: DataFrame, partners: Column) -> GroupedData:
    """Group classes into cells: units of work that pair an ``indexed`` tile with a ``searching`` tile.

    ``partners`` lists the tiles to compare with a class's own. Classes with the same ``root`` are already connected.
    """
    return (
        tiled.withColumn("other", explode(partners))
        .select(
            *(
                "class_id",
                "root",
                "n_members",
                "n_shingles",
                "tokens.token",
                "tokens.weight",
            ),
            *("neighbourhood", "neighbourhoods", "tile"),
            least("tile", "other").alias("indexed"),
            greatest("tile", "other").alias("searching"),
        )
        .groupBy("neighbourhood", "indexed", "searching")
    )


def _with_roots(classes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = look_up(
        classes.drop("root"),
        roots.withColumnRenamed("node", "class_id"),
        ["class_id"],
        "left",
    )
    return joined.withColumn("root", coalesce("root", "class_id"))


def _group_residual_cells(oversized: DataFrame) -> GroupedData:
    """Build cells that compare classes outside their neighbourhood's largest component with all its other classes."""
    loads = oversized.groupBy("neighbourhood", "root").agg(_load().alias("load"))
    sizes = loads.groupBy("neighbourhood").agg(
        F.max(struct("load", "root"))["root"].alias("largest"),
        ceil(F.max("load") / _TILE_TOKENS).alias("n_settled"),
        ceil((F.sum("load") - F.max("load")) / _TILE_TOKENS).alias("n_stray"),
    )
    is_residual = col("root") != col("largest")
    n_residual_tiles = col("n_stray")
    tile = when(is_residual, pmod("class_id", n_residual_tiles)).otherwise(
        n_residual_tiles + pmod("class_id", "n_settled")
    )
    tiled = look_up(
        oversized, materialize(sizes.filter(n_residual_tiles > 0)), ["neighbourhood"]
    )
    tiled = tiled.withColumns(
        {"tile": tile, "n_tiles": n_residual_tiles + col("n_settled")}
    )
    return _cells(
        tiled,
        when(is_residual, _all_tiles()).otherwise(
            sequence(lit(0), n_residual_tiles - 1)
        ),
    )


def _verified_pairs(
    cell: pa.Table,
    threshold: Fraction,
    pair_filter: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield a cell's similar row pairs and their overlaps, one batch of queries at a time.

    Only pairs accepted by ``pair_filter`` are verified. By default, two classes that share several neighbourhoods are
    verified only in the one with the lowest id, so each pair is emitted once.
    """
    sizes = cell["n_shingles"].to_numpy()
    tiles = cell["tile"].to_numpy()
    indexed_rows, query_rows = (
        np.flatnonzero(tiles == cell[side][0].as_py())
        for side in ("indexed", "searching")
    )
    (offsets, tokens), (_, weights) = arrays.from_lists(
        cell["token"]
    ), arrays.from_lists(cell["weight"])
    sets = _WeightedSets(offsets, tokens.to_numpy(), weights.to_numpy())
    neighbourhood_offsets, neighbourhoods = arrays.from_lists(cell["neighbourhoods"])
    lower_neighbourhoods = _WeightedSets(
        neighbourhood_offsets,
        neighbourhoods.to_numpy(),
        neighbourhoods.to_numpy() < cell["neighbourhood"][0].as_py(),
    )

    vectors = count_vectors(offsets, tokens.to_numpy(), weights.to_numpy())
    tree = CountTree(vectors[indexed_rows], sizes[indexed_rows])
    for batch in np.split(
        query_rows, range(_FIRST_QUERIES, len(query_rows), _QUERIES_AT_ONCE)
    ):
        query_indices, candidate_indices = tree.search(
            vectors[batch], sizes[batch], threshold
        )
        pairs = np.stack([batch[query_indices], indexed_rows[candidate_indices]])
        pairs = pairs[:, (tiles[pairs[0]] != tiles[pairs[1]]) | (pairs[0] < pairs[1])]
        left, right = pairs[
            :,
            (
                pair_filter(*pairs)
                if pair_filter
                else lower_neighbourhoods.overlaps(*pairs) == 0
            ),
        ]
        overlap = sets.overlaps(left, right)
        is_match = is_similar(overlap, sizes[left] + sizes[right], threshold)
        yield left[is_match], right[is_match], overlap[is_match]


def _build_spanning_forest(
    cell: pa.Table, threshold: Fraction, count_links: bool
) -> pa.Table:
    """Return each linked class's link count and ``near``, the representative of its component within the cell.

    Pairs already in the same component are skipped unless ``count_links`` is set.
    """
    ids = cell["class_id"].to_numpy()
    n_members = cell["n_members"].to_numpy()
    _, first_indices, inverse = np.unique(
        cell["root"].to_numpy(), return_index=True, return_inverse=True
    )
    roots, n_links = first_indices[inverse], np.zeros(len(ids), np.int64)
    for left, right, _ in _verified_pairs(
        cell, threshold, None if count_links else lambda a, b: roots[a] != roots[b]
    ):
        roots = components.merge_components(roots, left, right)
        np.add.at(n_links, np.append(left, right), n_members[np.append(right, left)])
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return pa.table(
        {"class_id": ids, "near": min_ids[roots], "n_links": n_links}
    ).filter(n_links > 0)


class _WeightedSets:
    """Weighted token sets, one per row. A token has the same weight in every row."""

    def __init__(self, offsets: np.ndarray, tokens: np.ndarray, weights: np.ndarray):
        unique_tokens, self._tokens = np.unique(tokens, return_inverse=True)
        self._offsets = offsets
        self._lengths = np.diff(offsets)
        self._weights = weights
        self._held = np.zeros(len(unique_tokens), np.int64)

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the weighted intersection size of each row pair. Pairs with the same left row must be contiguous."""
        overlaps = np.zeros(len(left), np.int64)
        bounds = arrays.run_offsets(left)
        for start, end in zip(bounds, bounds[1:]):
            left_slice = slice(*self._offsets[left[start] : left[start] + 2])
            right_rows = right[start:end]
            self._held[self._tokens[left_slice]] = self._weights[left_slice]
            matched_weights = self._held[
                self._tokens[
                    arrays.concat_ranges(
                        self._offsets[right_rows], self._lengths[right_rows]
                    )
                ]
            ]
            overlaps[start:end] = arrays.row_sums(
                matched_weights, arrays.lengths_to_offsets(self._lengths[right_rows])
            )
            self._held[self._tokens[left_slice]] = 0
        return overlaps
