"""Spark jobs that assign vectors to shards and route queries to the shards they need to probe.

A ``ShardMap`` has a bounded number of pivots so that it can be shipped in task closures. As a table
grows, each zone spans more shards, all of which a query must probe. Large tables therefore use two
levels. The top-level map only partitions the table into coarse cells (the ``district`` column).
Each cell has its own map, built on the executors and stored as a row. Queries are shuffled to those
maps.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    cos,
    count,
    desc,
    explode,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from hearthwalk.llm.shard_map import (
    PRIMARY_SHARD_SCHEMA,
    LOCATION_SCHEMA,
    ROUTES_SCHEMA,
    ShardMap,
    choose_pivots,
    assign_zones,
    stops,
)
from hearthwalk.llm.vectors import to_matrix
from hearthwalk.operators.joins import lookup
from hearthwalk.operators.ordering import top_k
from hearthwalk.sources.scratch import release, stage
from hearthwalk.sources.tables import create_literal_df

QUERY_KEY = ["query_id", "query_hash"]
# Use one pivot per ``ROWS_PER_PIVOT`` vectors. A map's pivots are chosen from a sample of eight
# vectors per pivot, capped at ``MAX_SAMPLE_ENTRIES`` scalar values.
ROWS_PER_PIVOT = 64
MAX_PIVOTS = 4096
MAX_SAMPLE_ENTRIES = 2**23
SAMPLE_PER_PIVOT = 8

# With fewer coarse cells, a second level is not worth the extra shuffles.
_MIN_COARSE_CELLS = 4
# A coarse cell holds the vectors of at least this many pivots, so most zones fit in a single cell.
_PIVOTS_PER_COARSE_CELL = 4
# A task handles about one probe per row of a shard group, and at least this many per shard row.
_PROBES_PER_SHARD_ROW = 4
_VECTORS_PER_BATCH = 256
_NO_SHARD = -1
_ZONE_KEY = ["stray", "pivot"]

# Takes a shard map, a query matrix and any extra query columns, and returns one value per query.
RoutingFunction = Callable[..., pa.Array]


@dataclass(frozen=True)
class IndexSizes:
    """Index sizing: total rows, maximum pivots per map, rows per shard and shards per group."""

    rows: int
    max_pivots: int
    shard_rows: int
    rack_shards: int

    @property
    def sample_rows(self) -> int:
        """Number of vectors sampled for pivot selection."""
        target_pivots = max(math.ceil(self.rows / ROWS_PER_PIVOT), 1)
        return SAMPLE_PER_PIVOT * min(target_pivots, self.max_pivots)

    @property
    def block_rows(self) -> int:
        """Target number of probe rows per task for a shard group or coarse cell."""
        return max(self.rack_shards, _PROBES_PER_SHARD_ROW) * self.shard_rows


def build_directory(
    vectors: DataFrame, sizes: IndexSizes
) -> ShardDirectory | TwoLevelShardDirectory:
    """Build a directory for staged (vec_id, embedding) ``vectors``; large inputs get two levels."""
    needs_two_levels = (
        sizes.rows > _MIN_COARSE_CELLS * ROWS_PER_PIVOT * sizes.max_pivots
    )
    return (TwoLevelShardDirectory if needs_two_levels else ShardDirectory)(
        vectors, sizes
    )


class ShardDirectory:
    """A single-level directory with one map per vector dimension, shipped in task closures.

    ``dealt`` holds the shard assignments as (shard, vec_id, embedding).
    """

    def __init__(self, vectors: DataFrame, sizes: IndexSizes) -> None:
        self._sizes = sizes
        self._maps: dict[int, ShardMap] = {}
        get_pivots = _pivots_by_width(vectors, sizes)
        location = _apply_by_width(
            lambda width, matrix: assign_zones(matrix, get_pivots(width)),
            LOCATION_SCHEMA,
        )
        located_df = vectors.withColumns(
            {"width": size("embedding"), "location": location}
        )
        self._located = stage(
            located_df.select("vec_id", "embedding", "width", "location.*")
        )
        self.dealt = self._lay_out(get_pivots)

    def with_homes(self, queries: DataFrame) -> DataFrame:
        """Add each query's primary shard as ``home``, dropping queries of unindexed dimensions."""
        return self.known(queries).withColumn(
            "home", self.answer(ShardMap.homes, PRIMARY_SHARD_SCHEMA)["home"]
        )

    def with_stops(self, queries: DataFrame, relaxation: float) -> DataFrame:
        """Add routes (``stops``) to non-primary shards that may meet the score threshold ``floor``."""
        routing_fn = partial(
            _route_to_additional_shards, relaxation, self._sizes.rack_shards
        )
        return queries.withColumn(
            "stops", self.answer(routing_fn, ROUTES_SCHEMA, "floor", "home")
        )

    def known(self, queries: DataFrame) -> DataFrame:
        """Filter ``queries`` to those whose dimension matches an indexed vector."""
        return queries.filter(size("embedding").isin(list(self._maps)))

    def answer(
        self, routing_fn: RoutingFunction, result_type: str, *columns: Column | str
    ) -> Column:
        """Apply ``routing_fn`` to each query's shard map, ``embedding`` and ``columns``.

        The queries must already be filtered by ``known``.
        """
        maps = self._maps
        return _apply_by_width(
            lambda width, *arrays: routing_fn(maps[width], *arrays),
            result_type,
            *columns,
        )

    def release_vectors(self) -> None:
        """Release the staged data backing ``dealt``. Queries can still be routed."""
        release(self._located)

    def _lay_out(self, get_pivots: Callable[[int], np.ndarray]) -> DataFrame:
        """Build the shard maps from the zones (up to two per pivot) and assign vectors to shards."""
        zones_df = _compute_zone_stats(self._located, "width")
        shard_rows = self._sizes.shard_rows
        zone_offsets, next_shard = [], 0
        for width, zones in groupby(
            sorted(zones_df.collect()), lambda zone: zone.width
        ):
            zones = list(zones)
            layout = ShardMap(
                get_pivots(width),
                [zone.asDict() for zone in zones],
                next_shard,
                shard_rows,
            )
            zone_offsets += [
                (*zone[:4], int(start)) for zone, start in zip(zones, layout.starts)
            ]
            self._maps[width], next_shard = layout, layout.end_shard
        if not zone_offsets:
            return self._located.selectExpr("0L AS shard", "vec_id", "embedding")
        schema = "width int, stray boolean, pivot bigint, rows bigint, start bigint"
        zone_offsets = broadcast(
            create_literal_df(self._located.sparkSession, zone_offsets, schema)
        )
        return _assign_shards(
            self._located.join(zone_offsets, ["width", *_ZONE_KEY]), shard_rows
        )


class TwoLevelShardDirectory:
    """A top-level ``ShardDirectory`` over coarse cells, plus a stored shard map for each cell.

    The total pivot count can grow to the square of the per-map limit, while the driver only holds
    the top-level map. No task receives more than one cell's sample or one block of its vectors.
    """

    def __init__(self, vectors: DataFrame, sizes: IndexSizes) -> None:
        min_cell_rows = math.ceil(
            _PIVOTS_PER_COARSE_CELL * sizes.rows / sizes.max_pivots
        )
        cell_rows = max(ROWS_PER_PIVOT * sizes.max_pivots, min_cell_rows)
        self._sizes = replace(sizes, rows=cell_rows)
        # Each cell reserves a shard id range of whole shard groups, large enough to hold every row.
        num_shard_groups = math.ceil(
            sizes.rows / (sizes.rack_shards * sizes.shard_rows)
        )
        self._stride = num_shard_groups * sizes.rack_shards
        self._upper = ShardDirectory(
            vectors, replace(sizes, shard_rows=cell_rows, rack_shards=1)
        )

        cell_vectors_df = self._upper.dealt.withColumnRenamed("shard", "district")
        pivots_df = stage(_pivots_by_group(cell_vectors_df, self._sizes))
        schema = f"{cell_vectors_df.schema.toDDL()}, location struct<{LOCATION_SCHEMA}>"
        located_df = cogroup_in_blocks(
            pivots_df, cell_vectors_df, "district", sizes, _locate_block, schema
        )
        self._located = stage(located_df.select(*cell_vectors_df.columns, "location.*"))
        self._upper.release_vectors()

        zones_df = stage(_compute_zone_stats(self._located, "district"))
        sorted_zones = sort_array(collect_list(struct(*zones_df.columns))).alias(
            "zones"
        )
        self._maps = stage(
            zones_df.groupBy("district")
            .agg(sorted_zones)
            .join(pivots_df, "district", "left")
        )
        release(pivots_df)
        preceding_rows = F.sum("rows").over(
            Window.partitionBy("district").orderBy(_ZONE_KEY)
        ) - col("rows")
        start = col("district") * self._stride * sizes.shard_rows + preceding_rows
        zone_offsets_df = zones_df.select(
            "district", *_ZONE_KEY, "rows", start.alias("start")
        )
        self.dealt = _assign_shards(
            lookup(self._located, zone_offsets_df, ["district", *_ZONE_KEY]),
            sizes.shard_rows,
        )

    def with_homes(self, queries: DataFrame) -> DataFrame:
        """Like ``ShardDirectory.with_homes``, picking the best shard from a few candidate cells."""
        cell_routes = self._upper.answer(_route_to_primary_shards, ROUTES_SCHEMA)
        candidates_df = self._ask(
            self._upper.known(queries),
            cell_routes,
            ShardMap.homes,
            f"struct<{PRIMARY_SHARD_SCHEMA}>",
        )
        best_df = top_k(candidates_df, QUERY_KEY, [desc("answer")], 1, "choice")
        return best_df.select(*queries.columns, "answer.home")

    def with_stops(self, queries: DataFrame, relaxation: float) -> DataFrame:
        """Like ``ShardDirectory.with_stops``, but with one row per query and unpruned coarse cell."""
        cell_routing_fn = partial(_route_to_additional_shards, relaxation, 1)
        cell_routes = self._upper.answer(
            cell_routing_fn, ROUTES_SCHEMA, "floor", lit(_NO_SHARD)
        )
        shard_routing_fn = partial(
            _route_to_additional_shards, relaxation, self._sizes.rack_shards
        )
        routed_df = self._ask(
            queries, cell_routes, shard_routing_fn, ROUTES_SCHEMA, "floor", "home"
        )
        return routed_df.withColumnRenamed("answer", "stops")

    def release_vectors(self) -> None:
        """Release the staged data backing ``dealt``. Queries can still be routed."""
        release(self._located)

    def _ask(
        self,
        queries: DataFrame,
        cell_routes: Column,
        routing_fn: RoutingFunction,
        result_type: str,
        *columns: str,
    ) -> DataFrame:
        """Run ``routing_fn`` per query and cell in ``cell_routes``, adding the result as ``answer``."""
        query_columns = queries.columns
        stride = self._stride
        shard_rows = self._sizes.shard_rows

        def route_block(district: pa.Table, block: pa.Table) -> pa.Table:
            zones, cell_id = (
                district[name][0].as_py() for name in ("zones", "district")
            )
            layout = ShardMap(
                _deserialize_pivots(district, block),
                zones,
                cell_id * stride,
                shard_rows,
            )
            inputs = (block[name].combine_chunks() for name in ("embedding", *columns))
            results = _apply_in_batches(
                lambda _, *arrays: routing_fn(layout, *arrays), *inputs
            )
            return block.select(query_columns).append_column("answer", results)

        # A trailing cell may be empty. The top-level map bounds the number of cells to broadcast.
        non_empty_cells_df = broadcast(self._maps.select("district"))
        probe_df = queries.withColumn("district", explode(cell_routes["rack"]))
        probe_df = stage(probe_df.join(non_empty_cells_df, "district", "left_semi"))
        schema = (
            f"{probe_df.select(query_columns).schema.toDDL()}, answer {result_type}"
        )
        return cogroup_in_blocks(
            self._maps, probe_df, "district", self._sizes, route_block, schema
        )


def cogroup_in_blocks(
    build_df: DataFrame,
    probe_df: DataFrame,
    key: str,
    sizes: IndexSizes,
    cogroup_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup on ``key``, applying ``cogroup_fn`` to the build rows and each block of probe rows.

    Skewed keys are salted: their probe rows are split into blocks, and their build rows are
    replicated to one task per block. ``probe_df`` is read twice.
    """
    block_counts_df = stage(
        probe_df.groupBy(key).agg(ceil(count("*") / sizes.block_rows).alias("n"))
    )
    build_df, probe_df = (
        lookup(df, block_counts_df, [key]).selectExpr(
            "* EXCEPT (n)", f"{block_sql} AS block"
        )
        for df, block_sql in [
            (build_df, "explode(sequence(0L, n - 1))"),
            (probe_df, f"pmod(xxhash64({', '.join(probe_df.columns)}), n)"),
        ]
    )
    cogrouped = build_df.groupBy(key, "block").cogroup(probe_df.groupBy(key, "block"))
    return cogrouped.applyInArrow(cogroup_fn, schema)


def _route_to_primary_shards(layout: ShardMap, queries: np.ndarray) -> pa.Array:
    return stops(len(queries), *layout.likely_shards(queries), 1)


def _route_to_additional_shards(
    relaxation: float,
    rack_shards: int,
    layout: ShardMap,
    queries: np.ndarray,
    floors: np.ndarray,
    homes: np.ndarray,
) -> pa.Array:
    query_indices, shards = layout.hopeful_shards(queries, floors, relaxation)
    is_additional = shards != homes[query_indices]
    return stops(
        len(queries), query_indices[is_additional], shards[is_additional], rack_shards
    )


def _compute_zone_stats(located_df: DataFrame, group_col: str) -> DataFrame:
    return located_df.groupBy(group_col, *_ZONE_KEY).agg(
        count("*").alias("rows"),
        F.min("angle").alias("nearest"),
        F.max("angle").alias("farthest"),
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
        avg(col("length") * cos("angle")).alias("reach"),
    )


def _assign_shards(df: DataFrame, shard_rows: int) -> DataFrame:
    """Assign shards by hashing each vector into its zone's range ``[start, start + rows)``."""
    shard_sql = (
        f"(start + pmod(xxhash64(vec_id, embedding), rows)) div {shard_rows} AS shard"
    )
    return df.selectExpr(shard_sql, "vec_id", "embedding")


def _presample_vectors(vectors: DataFrame, sizes: IndexSizes) -> DataFrame:
    """Downsample by the hash ``draw`` to a few times the sample size, limiting each task's output."""
    hashed_df = vectors.withColumn(
        "draw", xxhash64(lit("pivots"), "vec_id", "embedding")
    )
    return hashed_df.filter(
        col("draw") % max(sizes.rows // (2 * sizes.sample_rows), 1) == 0
    )


def _select_sample_pivots(sample: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return choose_pivots(to_matrix(sample), math.ceil(len(sample) / SAMPLE_PER_PIVOT))


def _pivots_by_width(
    vectors: DataFrame, sizes: IndexSizes
) -> Callable[[int], np.ndarray]:
    """Return a pivot lookup by dimension. Unsampled dimensions use the first basis vector."""
    sample = _presample_vectors(vectors, sizes).orderBy("draw").limit(sizes.sample_rows)
    sample = sample.toArrow()["embedding"].combine_chunks()
    widths = sample.value_lengths().to_numpy()
    pivots = {
        width: _select_sample_pivots(sample.filter(widths == width))
        for width in set(widths.tolist())
    }
    return lambda width: pivots[width] if width in pivots else np.eye(1, width)


def _pivots_by_group(cell_vectors_df: DataFrame, sizes: IndexSizes) -> DataFrame:
    sample_rows = sizes.sample_rows

    def select_cell_pivots(sample: pa.Table) -> pa.Table:
        pivots = _select_sample_pivots(
            sample.sort_by("draw")["embedding"][:sample_rows]
        )
        return pa.table(
            {"district": sample["district"][:1], "pivots": [pivots.tobytes()]}
        )

    samples_by_cell = _presample_vectors(cell_vectors_df, sizes).groupBy("district")
    return samples_by_cell.applyInArrow(
        select_cell_pivots, "district bigint, pivots binary"
    )


def _deserialize_pivots(district: pa.Table, block: pa.Table) -> np.ndarray:
    """Deserialize a cell's pivots for ``block``. Unsampled cells use the first basis vector."""
    serialized = district["pivots"].drop_null().to_pylist()
    width = len(block["embedding"][0])
    return (
        np.frombuffer(serialized[0]).reshape(-1, width)
        if serialized
        else np.eye(1, width)
    )


def _locate_block(district: pa.Table, block: pa.Table) -> pa.Table:
    pivots = _deserialize_pivots(district, block)
    vectors = block["embedding"].combine_chunks()
    locations = _apply_in_batches(
        lambda _, matrix: assign_zones(matrix, pivots), vectors
    )
    return block.drop_columns("block").append_column("location", locations)


def _apply_by_width(
    kernel: Callable[..., pa.Array], result_type: str, *columns: Column | str
) -> Column:
    def process_batch(embeddings: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        return _apply_in_batches(kernel, embeddings, *extra_columns)

    return arrow_udf(process_batch, result_type)("embedding", *columns)


def _apply_in_batches(
    kernel: Callable[..., pa.Array], embeddings: pa.Array, *extra_columns: pa.Array
) -> pa.Array:
    """Call ``kernel(width, matrix, *extra_columns)`` on same-dimension batches, keeping row order."""
    widths = embeddings.value_lengths().to_numpy()
    results = []
    for width in np.unique(widths).tolist():
        indices = np.flatnonzero(widths == width)
        for batch_indices in np.array_split(
            indices, math.ceil(len(indices) / _VECTORS_PER_BATCH)
        ):
            values = (column.take(batch_indices).to_numpy() for column in extra_columns)
            results.append(
                kernel(width, to_matrix(embeddings.take(batch_indices)), *values)
            )
    return pa.concat_arrays(results).take(widths.argsort(kind="stable").argsort())
