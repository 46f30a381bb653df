"""Weighted random walks implemented as a chain of joins.

Each walker is a row, and each hop is a join that finds the arc containing a random position on the
cumulative weight axis. The axis is bucketed into *slots* whose width is the mean arc weight, and
each arc is replicated to the slots it overlaps (a guide table: Chen and Asau, 1974). As a result:

* the slot table has at most twice as many rows as there are arcs;
* a hop is an equi-join on one integer key that matches few arcs per walker at any node degree;
* hubs do not cause join skew. A hub attracts many walkers because it has a large total weight,
  which also spreads it over many slots.

Walkers far outnumber arcs, so shuffling them is a last resort. Larger graphs use wider slots with
arcs packed into *pages* of arrays, which take about a sixth of the memory. If the pages do not fit
in one broadcast, countries are processed in batches. Walkers are shuffled only when a single
country is too large to broadcast. Its clients are then processed in waves, so that only one wave's
walkers are on disk at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    octet_length,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
)

from hearthwalk.config import RunConfig
from hearthwalk.functions.codegen import split_codegen_method
from hearthwalk.functions.draws import AUDIT_DRAWS, FAST_DRAWS, Draws
from hearthwalk.operators.graph import (
    CLIENT_SIDE,
    ITEM_SIDE,
    NODE_KEY,
    AxisRange,
    WeightAxis,
)
from hearthwalk.operators.joins import fits_broadcast, sized_lookup, task_count
from hearthwalk.operators.ordering import top_k
from hearthwalk.operators.waves import (
    Transform,
    run_in_waves,
    run_wave,
    estimate_wave_count,
)
from hearthwalk.sources.scratch import stage, stage_and_measure

# Shuffled walkers are staged after this many hops to limit recomputation after an executor loss.
HOPS_PER_STAGE = 7

# Broadcast-join hops per generated Java method; keeps codegen methods short.
_HOPS_PER_METHOD = 2

# Shuffle blocks grow quadratically with the task count, so cap it and let tasks run longer instead.
_SHUFFLE_TASKS_PER_CORE = 4

# Size of a slot row in a hash table: five integers, the row header and table pointers.
_SLOT_BYTES = 64

# Maximum arcs per page; must be a power of two. A paged slot holds half as many on average.
_PAGE_ARCS = 64

# Per-array overhead in a row, excluding elements: offset, length, null bitmap and padding.
_ARRAY_BYTES = 28


class SlotTable:
    """The arcs of a weight axis indexed by slot, with the strategy for joining walkers to them.

    The table, paged or unpaged, is broadcast if it is known to fit, which avoids shuffling walkers.
    Otherwise each hop is a shuffle hash join on the slot. All strategies produce the same walks.
    ``arcs`` has ``arc_count`` rows of (arc_start, arc_end, values...) on an axis of the given
    ``length``; values must be strings or non-negative integers.
    """

    def __init__(
        self, arcs: DataFrame, arc_count: int, length: int, walker_count: int
    ) -> None:
        self._values = dict(arcs.drop("arc_start", "arc_end").dtypes)
        self.paged = not fits_broadcast(arcs, 2 * arc_count * _SLOT_BYTES)
        mean_weight = max(1, -(-length // max(1, arc_count)))
        self._width = mean_weight * (_PAGE_ARCS // 2 if self.paged else 1)
        slot_range = (
            f"sequence(arc_start div {self._width}, (arc_end - 1) div {self._width})"
        )
        slots = arcs.withColumn("slot", explode(expr(slot_range)))
        self._staged, self._row_bytes = (
            self._pages(slots) if self.paged else (stage(slots), None)
        )
        self._plan_joins(self._staged, arc_count, walker_count)

    def within(self, axis_range: AxisRange, walker_count: int) -> SlotTable:
        """Return a copy filtered to ``axis_range``, with its join strategy re-planned."""
        subset = copy(self)
        slots = self._staged.filter(
            f"arc_end > {axis_range.start} AND arc_start < {axis_range.end}"
        )
        subset._plan_joins(slots, axis_range.arc_count, walker_count)
        return subset

    def sample_neighbor(self, walkers: str, draw: str, columns: Sequence[str]) -> str:
        """Build SQL that joins each walker to the arc sampled by ``draw``, selecting ``columns``."""
        strategy = "SHUFFLE_HASH" if self.shuffled else "BROADCAST"
        repartition_hint = (
            f"/*+ REPARTITION({self.tasks}, slot) */" if self.shuffled else ""
        )
        projection = ", ".join(columns)
        # Non-nullable join keys avoid an inferred null filter, which would evaluate the draw twice.
        joined = f"""
            SELECT /*+ {strategy}(slots) */ {"*" if self.paged else projection}
            FROM (
                SELECT {repartition_hint} *, coalesce(position div {self._width}, -1) AS slot
                FROM (SELECT *, coalesce(node + {draw}, -1) AS position FROM ({walkers}))
            ) walkers
            JOIN {{slots}} slots
              ON walkers.slot = slots.slot AND arc_start <= position AND position < arc_end
        """
        return (
            f"SELECT {projection} FROM ({self._search_page(joined)})"
            if self.paged
            else joined
        )

    def move(
        self, walkers: DataFrame, hops: Sequence[tuple[str, Sequence[str]]]
    ) -> DataFrame:
        """Advance ``walkers`` by one hop for each (draw, columns) in ``hops``.

        Unpaged hops are nested in one SQL statement, because chaining DataFrames makes Spark
        re-analyse all earlier joins at every hop, which takes seconds. Paged hops would nest too
        deeply, so each gets its own statement.
        """
        for hop_batch in [[hop] for hop in hops] if self.paged else [hops]:
            statement = "SELECT * FROM {walkers}"
            for draw, columns in hop_batch:
                statement = self.sample_neighbor(statement, draw, columns)
            walkers = walkers.sparkSession.sql(
                statement, walkers=walkers, slots=self._slots
            )
        return walkers

    def _plan_joins(self, slots: DataFrame, arc_count: int, walker_count: int) -> None:
        self.shuffled = self.paged and not fits_broadcast(
            slots, slots.agg(F.sum(self._row_bytes)).first()[0] or 0
        )
        # Slots are the build side and must fit in task memory; walkers are only streamed.
        self.tasks = max(
            task_count(slots, 2 * arc_count),
            task_count(slots, walker_count, _SHUFFLE_TASKS_PER_CORE),
        )
        self._slots = slots.repartition(self.tasks, "slot") if self.shuffled else slots

    def _pages(self, slots: DataFrame) -> tuple[DataFrame, Column]:
        """Pack each slot's arcs into pages of arrays; return the pages and their row size in bytes.

        A page spans ``arc_start`` to ``arc_end``, and ``page_offset`` holds each arc's start
        relative to the page. Integer arrays are downcast to 32 bits if their measured maximum fits.
        """
        arc_index = (
            row_number().over(Window.partitionBy("slot").orderBy("arc_start")) - 1
        )
        grouped = (
            slots.withColumn("page", floor(arc_index / _PAGE_ARCS))
            .groupBy("slot", "page")
            .agg(
                F.min("arc_start").alias("arc_start"),
                F.max("arc_end").alias("arc_end"),
                sort_array(collect_list(struct("arc_start", *self._values))).alias(
                    "arcs"
                ),
            )
        )
        arrays = {f"page_{name}": col("arcs")[name] for name in self._values}
        arrays["page_offset"] = expr(
            "transform(arcs, arc -> arc.arc_start - arc_start)"
        )
        pages = grouped.withColumns(arrays).drop("page", "arcs")
        numeric_cols = [
            name for name, dtype in pages.dtypes if dtype == "array<bigint>"
        ]
        string_cols = [name for name in arrays if name not in numeric_cols]
        max_exprs = {name: F.max(array_max(name)) for name in numeric_cols}
        pages, metrics = stage_and_measure(pages, **max_exprs)
        int32_cols = [name for name in numeric_cols if (metrics[name] or 0) < 2**31]
        arc_bytes = 8 * len(numeric_cols) - 4 * len(int32_cols) + 16 * len(string_cols)
        data_bytes = size("page_offset") * arc_bytes + octet_length(
            concat_ws("", *string_cols)
        )
        downcast = pages.withColumns(
            {name: col(name).cast("array<int>") for name in int32_cols}
        )
        return downcast, _SLOT_BYTES + len(arrays) * _ARRAY_BYTES + data_bytes

    def _search_page(self, query: str) -> str:
        """Build SQL that binary-searches a page for the arc at ``position`` and adds its values."""
        index, step = "0", _PAGE_ARCS
        while step := step // 2:
            can_advance = f"get(page_offset, {index} + {step}) <= position - arc_start"
            next_index = f"{index} + if({can_advance}, {step}, 0) AS place_{step}"
            query, index = f"SELECT *, {next_index} FROM ({query})", f"place_{step}"
        values = (
            f"CAST(get(page_{name}, {index}) AS {dtype}) AS {name}"
            for name, dtype in self._values.items()
        )
        return f"SELECT *, {', '.join(values)} FROM ({query})"


def sample_neighbors(axis: WeightAxis, draws_per_node: int, seed: int) -> DataFrame:
    """Sample each node's neighbors with replacement, reproducibly for a given ``seed``.

    Returns (node key..., draw_no, draw, dst).
    """
    arcs = axis.arcs.select("dst", "arc_start", "arc_end")
    slots = SlotTable(
        arcs, axis.arc_count, axis.length, axis.arc_count * draws_per_node
    )
    walkers = axis.nodes.selectExpr(
        "*", f"explode(sequence(0, {draws_per_node - 1})) AS draw_no"
    )
    draw = AUDIT_DRAWS.uniform_draw(
        "total", AUDIT_DRAWS.identity(str(seed), *NODE_KEY), "draw_no"
    )
    return slots.move(
        walkers, [(draw, [*NODE_KEY, "draw_no", "position - node AS draw", "dst"])]
    )


def seed_walkers(origins: DataFrame, walks_per_client: int) -> DataFrame:
    """Explode each origin into one row per ``walk``, numbered from 0."""
    return origins.withColumn(
        "walk", explode(sequence(lit(0), lit(walks_per_client - 1)))
    )


def random_walks(
    axis: WeightAxis,
    starts: DataFrame,
    config: RunConfig,
    draws: Draws = FAST_DRAWS,
    aggregate: Transform = lambda walks: walks,
) -> DataFrame:
    """Run walks from each (client_id, country) in ``starts``: one (origin, walk, path) per walk.

    ``origin`` is the starting client's node and ``path`` lists the item nodes visited. Each step
    moves to an item and then to a client; backtracking is allowed.

    ``aggregate`` is applied to the walks one wave of clients at a time, and only its output is
    stored. Its input contains all of a client's walks and is partitioned by ``origin``, so counting
    and ranking a client's visits needs no further shuffle.
    """
    origins, metrics = stage_and_measure(axis.origins(starts), origins=count("*"))
    walker_count = metrics["origins"] * config.walks_per_client
    arcs = axis.arcs_with_targets().select(
        "arc_start", "arc_end", "dst_node", "dst_total"
    )
    slots = SlotTable(arcs, axis.arc_count, axis.length, walker_count)

    def run_walks(
        slots: SlotTable, arc_count: int, walker_count: int, origins: DataFrame
    ) -> DataFrame:
        wave_count = 1
        if slots.shuffled:
            # Each hop leaves a shuffle copy of the walkers on disk until they are next staged.
            wave_count = estimate_wave_count(
                origins, walker_count, arc_count, copies=HOPS_PER_STAGE
            )
        tasks = task_count(origins, walker_count * config.walk_steps // wave_count)
        return run_in_waves(
            origins,
            "node",
            wave_count,
            lambda wave: aggregate(_walk(slots, wave, tasks, config, draws)),
        )

    @cache
    def can_broadcast(axis_range: AxisRange) -> bool:
        return not slots.within(axis_range, walker_count).shuffled

    axis_ranges = axis.stretches(can_broadcast) if slots.shuffled else []
    results = []
    if len(axis_ranges) < 2 or not walker_count:
        return run_walks(slots, axis.arc_count, walker_count, origins)
    for axis_range in axis_ranges:
        batch = origins.filter(
            col("node").between(axis_range.start, axis_range.end - 1)
        )
        if batch_walkers := batch.count() * config.walks_per_client:
            subset = slots.within(axis_range, batch_walkers)
            results.append(
                run_wave(
                    batch,
                    partial(run_walks, subset, axis_range.arc_count, batch_walkers),
                )
            )
    return reduce(DataFrame.unionByName, results)


def _walk(
    slots: SlotTable, origins: DataFrame, tasks: int, config: RunConfig, draws: Draws
) -> DataFrame:
    id_cols = ["origin", "walk", "identity"]
    visit_cols = []
    hops = []
    dst_cols = ["dst_node AS node", "dst_total AS total"]
    for step in range(config.walk_steps):
        to_item, to_client = (
            draws.uniform_draw("total", "identity", str(step), f"'{side}'")
            for side in (CLIENT_SIDE, ITEM_SIDE)
        )
        hops.append(
            (to_item, [*id_cols, *visit_cols, f"dst_node AS visit_{step}", *dst_cols])
        )
        visit_cols.append(f"visit_{step}")
        hops.append((to_client, [*id_cols, *visit_cols, *dst_cols]))
    hops.pop()

    origins = origins.withColumn("origin", col("node")).repartition(tasks, "origin")
    identity = draws.identity(str(config.seed), "client_id", "walk")
    walkers = seed_walkers(origins, config.walks_per_client).withColumn(
        "identity", expr(identity)
    )
    hops_per_method = 1 if slots.paged else _HOPS_PER_METHOD
    hops_per_batch = HOPS_PER_STAGE if slots.shuffled else hops_per_method
    for start in range(0, len(hops), hops_per_batch):
        if start > 0:
            walkers = (
                stage(walkers)
                if slots.shuffled
                else split_codegen_method(walkers, "origin")
            )
        walkers = slots.move(walkers, hops[start : start + hops_per_batch])
    if slots.paged:
        # Stop Spark from pushing path filters into the last page search and evaluating it again.
        walkers = split_codegen_method(walkers, "origin")

    walks = walkers.select("origin", "walk", array(*visit_cols).alias("path"))
    return walks.repartition(tasks, "origin") if slots.shuffled else walks


def visit_counts(
    walks: DataFrame, group_cols: Sequence[str] = ("origin",)
) -> DataFrame:
    """Count visits per group and node: (group_cols..., node, visits, first_seen).

    ``first_seen`` is the index of the earliest visit, ordered by walk and then by step.
    """
    steps = walks.select(
        *group_cols,
        (col("walk") * size("path")).alias("earlier_visits"),
        posexplode("path").alias("step", "node"),
    )
    return steps.groupBy(*group_cols, "node").agg(
        count("*").alias("visits"),
        F.min(col("earlier_visits") + col("step")).alias("first_seen"),
    )


def attributed_visit_counts(walks: DataFrame) -> DataFrame:
    """Return ``visit_counts`` with each visit attributed to the first item of its walk.

    ``because`` is the node with the most attributed visits (lowest id on ties), ``because_visits``
    is that count, and ``origins`` is the number of nodes with any attributed visits.
    """
    counts = visit_counts(
        walks.withColumn("because", col("path")[0]), ("origin", "because")
    )
    return counts.groupBy("origin", "node").agg(
        F.sum("visits").alias("visits"),
        F.min("first_seen").alias("first_seen"),
        F.min(struct(-col("visits"), "because"))["because"].alias("because"),
        F.max("visits").alias("because_visits"),
        count("*").alias("origins"),
    )


def top_k_items(
    counts: DataFrame, k: int, group_cols: Sequence[str] = ("origin",)
) -> DataFrame:
    """Return the top ``k`` items by visits per group, with ``list_rank``; ties by first visit."""
    return top_k(counts, group_cols, [desc("visits"), "first_seen"], k, "list_rank")


def ranked_visits(walks: DataFrame, axis: WeightAxis, config: RunConfig) -> DataFrame:
    """Return all ``visit_counts`` with decoded ids and ``list_rank``."""
    max_visits = config.walks_per_client * config.walk_steps
    return decode_node_ids(top_k_items(visit_counts(walks), max_visits), axis)


def decode_node_ids(rows: DataFrame, axis: WeightAxis) -> DataFrame:
    """Replace the numeric ``origin`` and ``node`` by ``client_id``, ``country`` and ``item_id``."""
    clients = axis.clients().select(col("node").alias("origin"), "client_id", "country")
    items = axis.items().select("node", "item_id")
    decoded = sized_lookup(
        rows.join(clients, "origin"), items, axis.item_bytes, ["node"]
    )
    return decoded.drop("origin", "node")
