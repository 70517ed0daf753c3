"""Approximate search for the largest inner products, with forests of random-projection trees.

One tree, the crown, divides the vectors into regions by their direction. A region is dealt into segments of bounded
size, each with a forest of its own. A query visits the segments of its most promising regions. There, one priority
queue over all trees picks the most promising leaves, their vectors are reranked exactly, and the best of all segments
are merged. The crown and each forest measure on their own vectors how many leaves the wanted recall takes, so
clustered vectors are searched quickly and shapeless ones thoroughly.
"""

from __future__ import annotations

import heapq
import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import islice
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    xxhash64,
)

from curbflow.llm.workspace import Store, workspace
from curbflow.storage import stored

# The crowns are fitted on a sample of about this many numbers in all.
SAMPLE_VALUES = 1 << 23
# So many of a forest's vectors serve as trial queries, to set how many leaves a search opens.
TRIAL_QUERIES = 64

# A region holds at least so many sampled vectors, which makes the crowns that much smaller than their sample.
_SAMPLES_PER_REGION = 32
# A node's direction is drawn from at most so many of its points.
_SPLIT_SAMPLE_SIZE = 512
# A search holds about so many scores of candidates at a time.
_SCORES_PER_BATCH = 1 << 23
# Distances from a leaf are counted in whole steps, so many to a unit.
_DISTANCE_STEPS = 2.0**32
_REGION_KEYS = ["dimensions", "region"]
_INDEX_SCHEMA = "dimensions int, region int, segment long, trees binary"


def build_index(
    vectors: DataFrame,
    *,
    k: int = 20,
    recall: float = 0.97,
    trees: int = 24,
    leaf_size: int = 48,
    segment_values: int = 1 << 20,
    sample_values: int = SAMPLE_VALUES,
    seed: int = 0,
    path: str | None = None,
) -> DataFrame:
    """Index every row of `vec_id` and `embedding` for searches of up to `k` neighbours, as a table at `path`.

    The table has a row for each `segment` of each `region`, and one without either for each crown. Only the regions'
    borders come from a sample, of about `sample_values` numbers. A segment holds about `segment_values` numbers, and a
    region at least two segments' worth. Segments are drawn by id, so copies of one vector do not crowd any.

    Rows with a null id take no part, nor do vectors that are null, zero, or hold a null or non-finite number.
    Vectors of different lengths never meet. A repeated row counts once, and further columns are ignored.
    """

    def plant(rows: pa.Table) -> pa.Table:
        random = np.random.default_rng(
            [seed, rows["region"][0].as_py(), rows["segment"][0].as_py()]
        )
        forest = _SegmentIndex.grown(
            rows["vec_id"].to_numpy(),
            _to_embedding_matrix(rows),
            trees,
            max(leaf_size, k + 1),
            random,
        )
        return _build_index_row(rows, forest.tuned(k, recall, random))

    def plant_crown(sample: pa.Table) -> pa.Table:
        random = np.random.default_rng(seed)
        leaf = max(
            len(sample) // sample["regions"][0].as_py(), _SAMPLES_PER_REGION, k + 1
        )
        forest = _SegmentIndex.grown(
            np.arange(len(sample)),
            _to_embedding_matrix(sample),
            1,
            leaf,
            random,
            points_of=_l2_normalize,
        )
        # What the crown misses no forest can find, so it is allowed only a third of their misses.
        budget = forest.tuned(k, 1 - (1 - recall) / 3, random).budget
        return _build_index_row(
            sample,
            _ProjectionTrees(
                trees=1,
                directions=forest.directions,
                offsets=forest.offsets,
                budget=budget,
            ),
        )

    vectors = _filter_valid_vectors(vectors)
    with workspace(vectors.sparkSession) as store:
        sample = _sample_routing_vectors(vectors, segment_values, sample_values, store)
        crowns = store(
            sample.groupBy("dimensions").applyInArrow(plant_crown, _INDEX_SCHEMA)
        )
        dealt = _assign_buckets(
            store(_route_to_regions(vectors, crowns, _ProjectionTrees.homes)),
            "segment",
            _row_capacity_sql(segment_values),
            store,
        )
        return stored(
            dealt.groupBy(*_REGION_KEYS, "segment")
            .applyInArrow(plant, _INDEX_SCHEMA)
            .unionByName(crowns),
            path,
        )


def find_nearest_neighbours(
    index: DataFrame, queries: DataFrame, *, k: int = 20, block_queries: int = 1024
) -> DataFrame:
    """For each row of `vec_id` and `embedding`, the `k` indexed rows found with the largest inner product.

    Returns `query_id`, `rank` from 1, `vec_id` and the exact `score` in double precision. A row with the query's
    own id is no candidate, ties go to the smaller id, and a query with fewer than `k` candidates gets them all.
    Queries that `build_index` would leave out get no rows, and neither does an empty table or index. Rows that
    share an id count as one, with their best score.
    """

    def search(segment: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if segment.num_rows and block.num_rows:
            forest = _SegmentIndex.from_bytes(segment["trees"][0].as_py())
            matrix = _to_embedding_matrix(block).astype(np.float64)
            for query_id, query, best in zip(
                block["vec_id"].to_pylist(), matrix, forest.shortlists(matrix, k + 1)
            ):
                found += [
                    (query_id, *neighbour)
                    for neighbour in forest.reranked(best, query, query_id, k)
                ]
        row = pa.struct(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        )
        return pa.Table.from_struct_array(pa.array(found, row))

    segments = index.filter("segment IS NOT NULL")
    visit = [*_REGION_KEYS, "segment", "block"]
    blocks = _assign_buckets(
        stored(get_probed_regions(index, queries)), "block", str(block_queries), stored
    )
    hosts = _replicate_to_buckets(segments, blocks, "block")
    visitors = _replicate_to_buckets(blocks, segments, "segment")
    found = hosts.groupBy(visit).cogroup(visitors.groupBy(visit))
    found = found.applyInArrow(search, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def get_probed_regions(index: DataFrame, queries: DataFrame) -> DataFrame:
    """Each usable query once for every `region` that it searches, which tells what a search will cost."""
    return _route_to_regions(
        _filter_valid_vectors(queries),
        index.filter("segment IS NULL"),
        _ProjectionTrees.promising,
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    least = array_min("embedding")
    greatest = array_max("embedding")
    infinity = lit(np.inf).cast("float")
    # NaN is greater than infinity, and a search that finds nothing in an array with a null gives null.
    finite = (greatest < infinity) & ~array_contains("embedding", -infinity)
    usable = col("vec_id").isNotNull() & finite & ((least != 0) | (greatest != 0))
    dimensions = F.size("embedding").alias("dimensions")
    return vectors.filter(usable).select(
        col("vec_id").cast("long"), "embedding", dimensions
    )


def _row_capacity_sql(values: int) -> str:
    return f"greatest({values} div dimensions, 1)"


def _sample_routing_vectors(
    vectors: DataFrame, segment_values: int, sample_values: int, store: Store
) -> DataFrame:
    """Distinct vectors, drawn by their hash, of the lengths that fill several `regions`."""
    counts = store(vectors.groupBy("dimensions").count())
    values = counts.agg(expr("sum(count * dimensions)")).first()[0] or 1
    regions = counts.selectExpr(
        "dimensions",
        f"((count - 1) div {_row_capacity_sql(segment_values)} + 1) div 2 AS regions",
    )
    return (
        vectors.filter(xxhash64("embedding") % -(-values // sample_values) == 0)
        .join(regions.filter("regions > 1"), "dimensions")
        .selectExpr(
            "dimensions",
            "int(NULL) AS region",
            "bigint(NULL) AS segment",
            "regions",
            "embedding",
        )
        .distinct()
    )


def _route_to_regions(
    vectors: DataFrame,
    crowns: DataFrame,
    choose: Callable[[_ProjectionTrees, np.ndarray], np.ndarray],
) -> DataFrame:
    """Each vector once for every `region` that `choose` gives it. A length without a crown has only region 0."""
    saved = {row.dimensions: bytes(row.trees) for row in crowns.collect()}
    if not saved:
        return vectors.withColumn("region", lit(0))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = {
            length: _ProjectionTrees.from_bytes(data) for length, data in saved.items()
        }
        for batch in batches:
            lengths = batch["dimensions"].to_numpy()
            for length in np.unique(lengths).tolist():
                rows = pa.table(batch.filter(lengths == length))
                regions = (
                    choose(trees[length], _to_embedding_matrix(rows))
                    if length in trees
                    else np.zeros((len(rows), 1))
                )
                rows = rows.take(np.arange(len(rows)).repeat(regions.shape[1]))
                yield from rows.append_column(
                    "region", pa.array(regions.ravel().astype(np.int32))
                ).to_batches()

    return vectors.mapInArrow(route, f"{vectors.schema.toDDL()}, region int")


def _assign_buckets(
    vectors: DataFrame, name: str, rows_each: str, store: Store
) -> DataFrame:
    """Deal the vectors of each region by id into numbered groups of about `rows_each`."""
    counts = vectors.groupBy(_REGION_KEYS).count()
    group = expr(f"pmod(xxhash64(vec_id), (count - 1) div {rows_each} + 1)")
    return (
        vectors.join(store(counts), _REGION_KEYS).withColumn(name, group).drop("count")
    )


def _replicate_to_buckets(rows: DataFrame, others: DataFrame, name: str) -> DataFrame:
    """Each row once for every number in column `name` of the `others` in its region."""
    last = stored(others.groupBy(_REGION_KEYS).agg(F.max(name).alias(name)))
    return rows.join(last, _REGION_KEYS).withColumn(
        name, explode(sequence(lit(0), name))
    )


def _build_index_row(rows: pa.Table, trees: _ProjectionTrees) -> pa.Table:
    return (
        rows.select([*_REGION_KEYS, "segment"])
        .slice(0, 1)
        .append_column("trees", pa.array([trees.to_bytes()]))
    )


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(rows.num_rows, -1)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Each vector scaled to length 1, without overflow."""
    vectors = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return (vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)).astype(
        np.float32
    )


def _scale_by_max_norm(vectors: np.ndarray) -> np.ndarray:
    """The vectors scaled so that the longest has length 1, without overflow."""
    vectors = vectors / np.float64(np.abs(vectors).max())
    return (vectors / np.linalg.norm(vectors, axis=-1).max()).astype(np.float32)


def _augment_for_mips(vectors: np.ndarray) -> np.ndarray:
    """One more coordinate puts all vectors on a sphere, where the largest inner product is the shortest distance."""
    points = _scale_by_max_norm(vectors)
    return np.column_stack(
        [points, np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))]
    )


@dataclass(frozen=True, kw_only=True)
class _ProjectionTrees:
    """A number of balanced `trees`, of which a search opens `budget` leaves.

    Node n splits at `offsets[n]` along `directions[n]` into nodes 2n and 2n + 1. The root of tree t is node
    `trees + t`. The nodes that do not split are the leaves, which are numbered from 0 through all trees.
    """

    trees: int
    directions: np.ndarray
    offsets: np.ndarray
    budget: int = 1

    def leaves(self, query: np.ndarray) -> Iterator[int]:
        """The leaves of all trees, by the sum of the squared margins by which a unit query lies outside them."""
        margins = self.directions @ query - self.offsets
        inner = len(self.offsets)
        nodes = 2 * len(self.offsets)
        near = np.arange(0, nodes, 2) + (margins > 0)
        # An entry of the queue is distance * nodes + node: one integer compares much faster than a pair.
        far = (np.square(margins) * _DISTANCE_STEPS).astype(np.int64) * nodes + (
            near ^ 1
        )
        queue = list(range(self.trees, 2 * self.trees))
        near = memoryview(near)
        far = memoryview(far)
        while queue:
            node = (entry := heapq.heappop(queue)) % nodes
            distance = entry - node
            while node < inner:
                heapq.heappush(queue, distance + far[node])
                node = near[node]
            yield node - inner

    def promising(self, queries: np.ndarray) -> np.ndarray:
        """For each query, the row of leaves that its search opens."""
        return np.array(
            [
                list(islice(self.leaves(query), int(self.budget)))
                for query in _l2_normalize(queries)
            ]
        )

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector, a row with the one leaf of the first tree in which its direction lies."""
        points = _l2_normalize(vectors)
        nodes = np.full(len(vectors), self.trees)
        while nodes[0] < len(self.offsets):
            nodes = 2 * nodes + (
                np.vecdot(points, self.directions[nodes]) > self.offsets[nodes]
            )
        return nodes[:, None] - len(self.offsets)

    def to_bytes(self) -> bytes:
        np.savez(
            buffer := io.BytesIO(),
            **{name: getattr(self, name) for name in self.__dataclass_fields__},
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        return cls(**np.load(io.BytesIO(data)))


@dataclass(frozen=True, kw_only=True)
class _SegmentIndex(_ProjectionTrees):
    """Trees over the distinct `vectors` of a segment, which `members[t]` lists leaf by leaf.

    Vector v has the `ids[id_starts[v]:id_starts[v + 1]]`.
    """

    vectors: np.ndarray
    ids: np.ndarray
    id_starts: np.ndarray
    members: np.ndarray

    @classmethod
    def grown(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        trees: int,
        leaf: int,
        random: np.random.Generator,
        points_of: Callable[[np.ndarray], np.ndarray] = _augment_for_mips,
    ) -> _SegmentIndex:
        as_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
        _, firsts, vector_of = np.unique(
            as_bytes, return_index=True, return_inverse=True
        )
        vector_of, ids = np.unique(np.column_stack([vector_of, ids]), axis=0).T
        points = points_of(vectors := vectors[firsts])

        depth = max((len(points) // leaf).bit_length() - 1, 0)
        directions = np.zeros((trees << depth, points.shape[1]), np.float32)
        offsets = np.zeros(trees << depth, np.float32)
        members = random.permuted(
            np.tile(np.arange(len(points), dtype=np.int32), (trees, 1)), axis=1
        )
        for tree, width in (
            (tree, 1 << level) for tree in range(trees) for level in range(depth)
        ):
            nodes = slice((trees + tree) * width, (trees + tree + 1) * width)
            directions[nodes], offsets[nodes], members[tree] = _compute_median_splits(
                points, members[tree], width, random
            )
        return cls(
            trees=trees,
            directions=directions[:, : vectors.shape[1]].copy(),
            offsets=offsets,
            vectors=vectors,
            ids=ids,
            id_starts=np.searchsorted(vector_of, np.arange(len(vectors) + 1)),
            members=members,
        )

    @cached_property
    def _leaf_members(self) -> np.ndarray:
        places, _ = _get_node_positions(
            len(self.vectors), len(self.offsets) // self.trees
        )
        return self.members[:, places].reshape(-1, places.shape[1]).astype(np.intp)

    def tuned(
        self, k: int, recall: float, random: np.random.Generator
    ) -> _SegmentIndex:
        """With the budget at which trial queries find the share `recall` of their true `k` nearest."""
        found_at = []
        nearest = min(k + 1, len(self.vectors))
        for trial in random.permutation(len(self.vectors))[:TRIAL_QUERIES]:
            query = _l2_normalize(self.vectors[trial])
            missing = np.zeros(len(self.vectors), bool)
            missing[np.argpartition(self.vectors @ query, -nearest)[-nearest:]] = True
            missing[trial] = False
            wanted = len(found_at) + missing.sum()
            for opened, leaf in enumerate(self.leaves(query), 1):
                members = self._leaf_members[leaf]
                if (hits := members[missing[members]]).size:
                    found_at += [opened] * len(set(hits))
                    missing[hits] = False
                if len(found_at) == wanted:
                    break
        return replace(
            self, budget=int(np.quantile(found_at or [1], recall, method="higher"))
        )

    def shortlists(self, queries: np.ndarray, length: int) -> Iterator[np.ndarray]:
        """For each query, the vectors in its opened leaves that can be among the `length` best of those.

        Single precision rules out only the ones that trail by more than its rounding can explain.
        """
        rounding = (queries.shape[1] + 4) * np.finfo(np.float32).eps
        last = max(len(self.vectors) - length, 0)
        at_once = max(
            _SCORES_PER_BATCH // (int(self.budget) * self._leaf_members.shape[1]), 1
        )
        for start in range(0, len(queries), at_once):
            opened = self.promising(some := queries[start : start + at_once])
            for leaves, scores in zip(
                opened, self._leaf_scores(_l2_normalize(some), opened)
            ):
                rough = np.full(len(self.vectors), -np.inf, np.float32)
                rough[self._leaf_members[leaves].ravel()] = scores
                yield np.flatnonzero(rough > np.partition(rough, last)[last] - rounding)

    def _leaf_scores(self, queries: np.ndarray, opened: np.ndarray) -> np.ndarray:
        """Each query's rough scores in its opened leaves. A leaf is fetched once for all its visitors."""
        points = _scale_by_max_norm(self.vectors)
        visits = np.argsort(opened, axis=None)
        leaves, starts = np.unique(opened.ravel()[visits], return_index=True)
        scores = np.empty((opened.size, self._leaf_members.shape[1]), np.float32)
        for members, own in zip(
            self._leaf_members[leaves], np.split(visits, starts[1:])
        ):
            scores[own] = (
                queries.take(own // opened.shape[1], axis=0)
                @ points.take(members, axis=0).T
            )
        return scores.reshape(len(queries), -1)

    def reranked(
        self, best: np.ndarray, query: np.ndarray, own_id: int, k: int
    ) -> list[tuple[int, float]]:
        """The `k` nearest ids of the `best` vectors, with their exact scores."""
        # Summed from left to right: a matrix product may round equal vectors differently, which would break ties.
        scores = np.cumsum(self.vectors[best] * query, axis=1)[:, -1]
        rows = (
            (-score, vec_id)
            for vector, score in zip(best.tolist(), scores.tolist())
            for vec_id in self.ids[self.id_starts[vector] : self.id_starts[vector + 1]][
                : k + 1
            ].tolist()
            if vec_id != own_id
        )
        return [(vec_id, -loss) for loss, vec_id in heapq.nsmallest(k, rows)]


def _get_node_positions(size: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A row of places for each of `width` nodes that share `size` points, and which only repeat a node's last."""
    borders = np.arange(width + 1) * size // width
    places = borders[:-1, None] + np.arange(-(-size // width))
    return np.minimum(places, borders[1:, None] - 1), places >= borders[1:, None]


def _compute_median_splits(
    points: np.ndarray, members: np.ndarray, width: int, random: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For a level of `width` nodes: a random direction each, their points' median along it, and the members in order.

    A direction is drawn from the node's own spread and turned towards its longer axes, so that it parts clusters.
    """
    places, padding = _get_node_positions(len(members), width)
    nodes = points.take(members[places], axis=0)
    drawn = nodes[:, :: -(-nodes.shape[1] // _SPLIT_SAMPLE_SIZE)]
    centred = drawn - drawn.mean(axis=1, keepdims=True)
    along = random.standard_normal((width, 1, centred.shape[1]), np.float32)
    for spread in (centred, centred, nodes):
        directions = along @ centred
        directions /= np.maximum(
            np.linalg.norm(directions, axis=2, keepdims=True), 1e-18
        )
        along = directions @ spread.mT
    along = np.where(padding, np.inf, along[:, 0])
    node = np.arange(width)[:, None]
    order = np.argsort(along, axis=1)
    middle = (2 * node + 1) * len(members) // (2 * width) - places[:, :1]
    medians = along[node, order[node, middle + [-1, 0]]].mean(axis=1)
    return directions[:, 0], medians, members[places][node, order][~padding]
