"""Nearest-neighbour search by inner product, using one vantage-point tree per shard.

Vectors are sharded by direction (see ``shard_map``), and each tree is built once and stored as
rows. A query first searches its home shard, the most promising one. The k-th best score there
becomes its threshold (``floor``), and it only probes other shards whose upper bound reaches that
threshold. For clustered vectors this is a few shards regardless of the total; for unstructured
vectors it is nearly all of them. To handle that case, each task holds a shard group (``rack``): a
query is shuffled once to the group, tightens its threshold after each tree, and produces k rows per
group instead of k per shard. ``shard_directory`` assigns vectors to shards and routes queries.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    size,
    when,
)

from hearthwalk.llm.shard_directory import (
    MAX_PIVOTS,
    MAX_SAMPLE_ENTRIES,
    QUERY_KEY,
    SAMPLE_PER_PIVOT,
    IndexSizes,
    build_directory,
    cogroup_in_blocks,
)
from hearthwalk.llm.shard_map import MAX_SHARDS_PER_GROUP
from hearthwalk.llm.texts import positions_in_runs
from hearthwalk.llm.vantage_tree import VantageTree
from hearthwalk.llm.vectors import is_finite, to_matrix
from hearthwalk.operators.ordering import top_k
from hearthwalk.sources.scratch import release, stage, stage_and_measure

RELAXATION = 1.1
# By default, shards are as large as possible without leaving a core idle.
MIN_SHARD_ROWS, MAX_SHARD_ROWS = 1024, 8192
# Maximum number of vector components in a shard group, unless a single shard exceeds it.
MAX_SHARD_GROUP_ENTRIES = 2**24

_QUERIES_PER_BATCH = 512
_SENTINEL_ID = np.iinfo(np.int64).max
_RESULT_SCHEMA = "query_id bigint, query_hash bigint, vec_id bigint, score double"


class NeighborIndex:
    """A reusable top-``k`` search index over the valid (vec_id, embedding) rows of ``vectors``.

    Vectors and queries are dropped if the id is null, or the embedding is null, zero or has a null
    or non-finite component. Identical rows are deduplicated; different vectors with the same id are
    separate candidates and separate queries. Only the pivots are sampled. Every vector is indexed
    and contributes to the bounds, except duplicate embeddings that can never be returned because
    ties go to the smaller id.

    Unless ``rack_shards`` is given, shard groups are as large as ``MAX_SHARD_GROUP_ENTRIES`` allows
    while leaving at least one per core. ``max_pivots`` limits the size of a shard map, and thus
    driver memory; a table that needs many more pivots gets a second level of maps.
    """

    def __init__(
        self,
        vectors: DataFrame,
        k: int,
        shard_rows: int | None = None,
        rack_shards: int | None = None,
        max_pivots: int = MAX_PIVOTS,
    ) -> None:
        if rack_shards is not None and not 1 <= rack_shards <= MAX_SHARDS_PER_GROUP:
            raise ValueError(
                f"rack_shards must lie between 1 and {MAX_SHARDS_PER_GROUP}"
            )
        if min(k, max_pivots) < 1 or (shard_rows is not None and shard_rows < 1):
            raise ValueError("k, shard_rows and max_pivots must be at least 1")
        # Keep up to k + 1 copies of each embedding, since self-matches are excluded.
        candidates, metrics = stage_and_measure(
            top_k(
                _filter_valid_vectors(vectors), ["embedding"], ["vec_id"], k + 1, "copy"
            ).drop("copy"),
            rows=count("*"),
            widest=F.max(size("embedding")),
        )
        rows_per_core = math.ceil(
            metrics["rows"] / vectors.sparkSession.sparkContext.defaultParallelism
        )
        shard_rows = shard_rows or min(
            max(rows_per_core, MIN_SHARD_ROWS), MAX_SHARD_ROWS
        )
        max_dim = metrics["widest"] or 1
        group_capacity = (
            min(rows_per_core, MAX_SHARD_GROUP_ENTRIES // max_dim) // shard_rows
        )
        rack_shards = rack_shards or min(max(group_capacity, 1), MAX_SHARDS_PER_GROUP)
        max_pivots = min(
            max(MAX_SAMPLE_ENTRIES // (SAMPLE_PER_PIVOT * max_dim), 1), max_pivots
        )
        self._k = k
        self._sizes = IndexSizes(metrics["rows"], max_pivots, shard_rows, rack_shards)
        self._directory = build_directory(candidates, self._sizes)
        release(candidates)
        sharded = self._directory.dealt
        tree_schema = f"{sharded.schema.toDDL()}, place bigint, fork array<double>"
        self._trees = stage(
            sharded.groupBy("shard").applyInArrow(_build_tree, tree_schema)
        )
        self._directory.release_vectors()

    def search(self, queries: DataFrame, relaxation: float = RELAXATION) -> DataFrame:
        """Return (query_id, rank, vec_id, score) for each query's top ``k`` by inner product.

        A ``relaxation`` of 1 gives an exact search; larger values prune more, across and within
        shards, and may miss neighbours. Scores are always exact, in double precision, and ties go
        to the smaller id. Vectors with the query's own id or a different dimension are excluded,
        and a query gets fewer than ``k`` rows if there are not enough candidates.
        """
        _, home_results, routed_queries = self._first_leg(queries, relaxation)
        candidates = home_results.unionByName(self._visit(routed_queries, relaxation))
        ranked = top_k(
            candidates, QUERY_KEY, [desc("score"), "vec_id"], self._k, "rank"
        )
        return ranked.select("query_id", "rank", "vec_id", "score")

    def routes(self, queries: DataFrame, relaxation: float = RELAXATION) -> DataFrame:
        """Return (query_id, shard, rack) for each shard that ``search`` would probe.

        A query is shuffled once to its home shard, and once per group for its remaining shards.
        """
        home_queries, _, routed_queries = self._first_leg(queries, relaxation)
        rack_shards = self._sizes.rack_shards
        return (
            home_queries.unionByName(routed_queries)
            .select("query_id", inline("stops"))
            .selectExpr("*", f"explode(sequence(0, {rack_shards - 1})) AS place")
            .filter("getbit(shards, place) = 1")
            .selectExpr("query_id", f"rack * {rack_shards} + place AS shard", "rack")
        )

    def _first_leg(
        self, queries: DataFrame, relaxation: float
    ) -> tuple[DataFrame, ...]:
        """Search home shards; return (home queries, results, queries routed to other shards)."""
        if relaxation < 1:
            raise ValueError("relaxation must be at least 1")
        keys = "vec_id AS query_id", "xxhash64(embedding) AS query_hash"
        assigned = stage(
            self._directory.with_homes(
                _filter_valid_vectors(queries).selectExpr(*keys, "embedding")
            )
        )
        rack_shards = self._sizes.rack_shards
        no_threshold = lit(-math.inf)
        home_route_sql = f"""array(named_struct(
            'rack', home div {rack_shards}, 'shards', shiftleft(1L, int(home % {rack_shards}))))"""
        home_queries = assigned.withColumns(
            {"floor": no_threshold, "stops": expr(home_route_sql)}
        )
        home_results = stage(self._visit(home_queries, relaxation))
        kth_score = when(count("*") == self._k, F.min("score")).alias("floor")
        with_thresholds = assigned.join(
            home_results.groupBy(QUERY_KEY).agg(kth_score), QUERY_KEY, "left"
        )
        with_thresholds = with_thresholds.withColumn(
            "floor", coalesce("floor", no_threshold)
        )
        return (
            home_queries,
            home_results,
            stage(self._directory.with_stops(with_thresholds, relaxation)),
        )

    def _visit(self, queries: DataFrame, relaxation: float) -> DataFrame:
        """Return top matches above ``floor`` for staged ``queries``, per group in ``stops``."""
        k, rack_shards = self._k, self._sizes.rack_shards

        def search_group(shard_group: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard_group(shard_group, block, k, relaxation, rack_shards)

        shard_groups = self._trees.withColumn("rack", expr(f"shard div {rack_shards}"))
        probes = queries.select(*QUERY_KEY, "embedding", "floor", inline("stops"))
        return cogroup_in_blocks(
            shard_groups, probes, "rack", self._sizes, search_group, _RESULT_SCHEMA
        )


def find_nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = RELAXATION,
    shard_rows: int | None = None,
) -> DataFrame:
    """Build a ``NeighborIndex`` over ``vectors`` and run a single ``search`` for ``queries``."""
    return NeighborIndex(vectors, k, shard_rows).search(queries, relaxation)


def measure_recall(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = RELAXATION,
    shard_rows: int | None = None,
) -> float:
    """Return recall@k for ``relaxation`` against an exact search, or 1 if there are no neighbours.

    This runs two searches, so tune the factor on a few thousand ``queries``.
    """
    index = NeighborIndex(vectors, k, shard_rows)
    exact, approximate = (index.search(queries, factor) for factor in (1, relaxation))
    hits = approximate.selectExpr("query_id", "vec_id", "1 AS hit").distinct()
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    return joined.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("bigint"), "embedding").filter(
        is_finite("embedding")
    )
    return df.filter("vec_id IS NOT NULL AND exists(embedding, x -> x != 0)").distinct()


def _build_tree(shard: pa.Table) -> pa.Table:
    """Add each row's tree position (``place``) and store splits (``fork``) in the leading rows."""
    ids = shard["vec_id"].to_numpy()
    vectors = to_matrix(shard["embedding"])
    id_order = np.lexsort((vectors.sum(axis=1), ids))
    order, splits = VantageTree(ids[id_order], vectors[id_order]).layout
    padded_splits = pa.array(
        [*splits, *[None] * (len(order) - len(splits))], pa.list_(pa.float64())
    )
    tree_rows = shard.take(id_order[order]).append_column(
        "place", pa.array(np.arange(len(order)))
    )
    return tree_rows.append_column("fork", padded_splits)


def _restore_tree(shard: pa.Table) -> VantageTree:
    shard = shard.sort_by("place")
    layout = np.arange(len(shard)), np.array(shard["fork"].drop_null().to_pylist())
    return VantageTree(
        shard["vec_id"].to_numpy(), to_matrix(shard["embedding"]), layout
    )


def _search_shard_group(
    shard_group: pa.Table, block: pa.Table, k: int, relaxation: float, rack_shards: int
) -> pa.Table:
    """Return each query's top ``k`` across the shards selected by its ``shards`` bitmask."""
    query_ids = block["query_id"].to_numpy()
    shard_masks = block["shards"].to_numpy()
    embeddings = block["embedding"].combine_chunks()
    shard_ids = shard_group["shard"].to_numpy()
    acc = _TopKAccumulator(block["floor"].to_numpy(), k)
    batch_size = _QUERIES_PER_BATCH
    for shard in np.unique(shard_ids):
        routed_rows = np.flatnonzero(shard_masks & (1 << shard % rack_shards))
        if not len(routed_rows):
            continue
        tree = _restore_tree(shard_group.filter(shard_ids == shard))
        for rows in np.split(
            routed_rows, range(batch_size, len(routed_rows), batch_size)
        ):
            queries = to_matrix(embeddings.take(rows))
            acc.add(
                rows,
                *tree.search(query_ids[rows], queries, k, relaxation, acc.floors[rows]),
            )
    query_indices, ids, scores = acc.found()
    query_keys = {
        "query_id": query_ids[query_indices],
        "query_hash": block["query_hash"].to_numpy()[query_indices],
    }
    return pa.table({**query_keys, "vec_id": ids, "score": scores})


class _TopKAccumulator:
    """Running top ``k`` matches per query. The k-th score, once available, is its threshold."""

    def __init__(self, thresholds: np.ndarray, k: int) -> None:
        self.floors, self._k = thresholds.copy(), k
        self._counts = np.zeros(len(thresholds), np.int64)
        self._ids = np.full((len(thresholds), k), _SENTINEL_ID)
        self._scores = np.full((len(thresholds), k), -np.inf)

    def add(
        self,
        rows: np.ndarray,
        query_indices: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Merge in the ``VantageTree.search`` results for the queries in ``rows``."""
        k = self._k
        counts = np.bincount(query_indices, minlength=len(rows))
        pad_width = ((0, 0), (0, k))
        positions = k + positions_in_runs(counts)
        all_ids = np.pad(self._ids[rows], pad_width, constant_values=_SENTINEL_ID)
        all_scores = np.pad(self._scores[rows], pad_width, constant_values=-np.inf)
        all_ids[query_indices, positions], all_scores[query_indices, positions] = (
            ids,
            scores,
        )
        order = np.lexsort((all_ids, -all_scores))[:, :k]
        self._ids[rows] = np.take_along_axis(all_ids, order, axis=1)
        self._scores[rows] = np.take_along_axis(all_scores, order, axis=1)
        self._counts[rows] += counts
        self.floors[rows] = np.fmax(self.floors[rows], self._scores[rows, -1])

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query index, vector id, inner product) arrays for the current top matches."""
        filled = np.arange(self._k) < self._counts[:, None]
        return np.nonzero(filled)[0], self._ids[filled], self._scores[filled]
