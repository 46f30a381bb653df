"""Repair conversations with missing, blank, duplicate or truncated turns, or incorrect roles.

Spark detects each row's fault and encodes a conversation as one letter per row. ``edit_search``
selects the edits from this encoding and Spark applies them, so no text has to leave the JVM.

Long conversations are split into pages. Each page is summarized by its cheapest path between every
pair of states, runs of summaries are merged recursively, and the optimal boundary states are
propagated back down. The edits match those of a single search over the whole conversation, but no
task ever holds more than a page.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    get,
    isnull,
    lag,
    lit,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    transform,
    try_sum,
    upper,
    when,
)

from hearthwalk.llm import edit_search as search
from hearthwalk.llm.batches import map_partition_rows, apply_row_udf
from hearthwalk.llm.edit_search import EditCosts, Transition, EditPathSearch, Step
from hearthwalk.llm.texts import WHITE_SPACE, sanitize_text
from hearthwalk.operators.joins import lookup
from hearthwalk.operators.ordering import running_sum
from hearthwalk.sources.scratch import stage, stage_and_measure

# Search time is quadratic in the rows per page, and each row adds a level of recursion.
PAGE_ROWS, MAX_PAGE_ROWS = 64, 256
SENTENCE_TERMINATORS = (".", "!", "?")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_SORT_COLUMNS = ("turn", "role", "text")
_PAGE_KEY = ["conversation", "page"]
_PLAN_CACHE_SIZE = 50_000
_TRANSITIONS_TYPE = pa.list_(
    pa.struct(
        {"label": "string", "source": "int32", "target": "int32", "cost": "int64"}
    )
)
# A repaired turn holds the index of its source row, if any, and its role if newly assigned.
_TURNS_TYPE = pa.list_(pa.struct({"row": "int32", "role": "string"}))
_PLAN_TYPE = pa.struct({"edits": "string", "cost": "int64", "turns": _TURNS_TYPE})
_AUDIT_SCHEMA = pa.schema(
    dict.fromkeys(("conv_id", *COUNT_COLUMNS), "int64")
    | {"audit": "string", "repaired_sha256": "string"}
)


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), page_rows: int = PAGE_ROWS
) -> DataFrame:
    """Repair each conversation in (conv_id, turn, role, text) rows at minimum edit cost.

    Returns (conv_id, page, whole, turns, edits) and the ``COUNT_COLUMNS`` for each page of up to
    ``page_rows`` input rows. ``whole`` marks a page that holds an entire conversation. ``turns``
    holds the repaired (role, text) pairs, and ``edits`` the initials of the Delete, Insert, Keep
    and Rerole operations in order. Ties on cost are broken by the ASCII order of the edits.
    Inserted turns have empty text.

    Each row has at most one fault, the first that applies: ``blank`` (only whitespace),
    ``duplicate`` (same role and text as an earlier row) or ``truncated`` (does not end in one of
    the ``SENTENCE_TERMINATORS``). Blank and duplicate rows are always deleted. ``gaps`` counts
    skipped turn numbers, and ``illegal`` counts adjacent role pairs that are not in
    ``VALID_ROLE_TRANSITIONS``. Roles are identified by their first letter.

    Rows are ordered by turn (nulls first), then role and text, so a repeated row is a duplicate. A
    null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    """
    if not 2 <= page_rows <= MAX_PAGE_ROWS:
        raise ValueError(f"page_rows must be from 2 to {MAX_PAGE_ROWS}")
    rows = turns.select(
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("conversation"),
        col("turn").cast("bigint"),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    sizes = rows.groupBy("conversation").agg(F.count("*").alias("size"))
    multi_page, metrics = stage_and_measure(
        sizes.filter(col("size") > page_rows), most=F.max("size")
    )
    planner = _RepairPlanner(costs)
    if metrics["most"] is None:
        return _repair_single_page(rows, planner, page_rows)
    single_page, multi_page = (
        lookup(rows, multi_page, ["conversation"], how)
        for how in ("left_anti", "inner")
    )
    repaired = _repair_multi_page(multi_page, planner, page_rows, metrics["most"])
    return _repair_single_page(single_page, planner, page_rows).unionByName(repaired)


def explode_repaired_turns(pages: DataFrame) -> DataFrame:
    """Explode repaired ``pages`` to (conv_id, turn, role, text) rows numbered consecutively from 0.

    A conversation with no remaining turns produces no rows. Multi-page conversations are numbered
    with a running sum of page sizes, so they stay distributed across tasks.
    """
    pages = pages.select("conv_id", "page", "whole", "turns")
    size = F.size("turns").cast("bigint")
    single_page = pages.filter("whole").withColumn("so_far", size)
    multi_page = running_sum(
        pages.filter("NOT whole"), ["conv_id"], ["page"], size, "so_far"
    )
    offset = (col("so_far") - size).alias("earlier")
    turns = single_page.unionByName(multi_page).select(
        "conv_id", offset, posexplode("turns")
    )
    return turns.selectExpr("conv_id", "earlier + pos AS turn", "col.*")


def count_repairs(pages: DataFrame) -> DataFrame:
    """Sum the ``COUNT_COLUMNS`` over each conversation's repaired ``pages``."""
    return pages.groupBy("conv_id").agg(
        *(try_sum(name).alias(name) for name in COUNT_COLUMNS)
    )


def audit_repairs(pages: DataFrame) -> DataFrame:
    """Return the ``count_repairs`` columns plus ``audit`` (all edits) and ``repaired_sha256``.

    The checksum covers one ``role:text`` line per repaired turn. A ``whole`` page is audited
    without a shuffle. SHA-256 is sequential, so a single task streams all pages of a multi-page
    conversation; ``count_repairs`` avoids this step.
    """
    lines = transform("turns", lambda turn: concat(turn.role, lit(":"), turn.text))
    pages = pages.withColumn("lines", array_join(lines, "\n"))
    digest = sha2("lines", 256).alias("repaired_sha256")
    single_page = pages.filter("whole").select(
        "conv_id", *COUNT_COLUMNS, col("edits").alias("audit"), digest
    )
    sorted_pages = (
        pages.filter("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "page")
        .select("conv_id", "edits", "lines", *COUNT_COLUMNS)
    )
    return single_page.unionByName(
        map_partition_rows(sorted_pages, _audit_partition, _AUDIT_SCHEMA)
    )


class _RepairPlanner:
    """Plans page repairs from row kinds. Most pages are alike, so plans are cached per task."""

    def __init__(self, costs: EditCosts) -> None:
        roles = f"sua{search.OTHER_ROLE}"
        kinds = roles + roles.upper() + search.UNUSABLE + search.END
        self._steps = {kind: costs.step(kind) for kind in kinds}
        self._plans: dict[tuple[str, int, int], tuple] = {}

    def crossings(self, kinds: str) -> list[tuple]:
        return _serialize_transitions(
            search.crossings([self._steps[kind] for kind in kinds])
        )

    def plan(self, kinds: str, source: int, target: int) -> tuple:
        if len(self._plans) > _PLAN_CACHE_SIZE:
            self._plans.clear()
        if (kinds, source, target) not in self._plans:
            path = EditPathSearch(
                [self._steps[kind] for kind in kinds], target
            ).cheapest(source)
            plan = (
                search.path_labels(path),
                search.path_cost(path),
                list(_path_to_turns(path)),
            )
            self._plans[kinds, source, target] = plan
        return self._plans[kinds, source, target]


def _path_to_turns(
    path: Iterable[Transition],
) -> Iterator[tuple[int | None, str | None]]:
    row_index = 0
    for transition in path:
        if transition.label == search.KEEP:
            yield row_index, None
        elif transition.label in (search.REROLE, search.INSERT):
            yield row_index if transition.advance else None, search.expected_role(
                transition.source
            )
        row_index += transition.advance


def _repair_single_page(
    rows: DataFrame, planner: _RepairPlanner, page_rows: int
) -> DataFrame:
    """Repair conversations that fit in one page. The windows and aggregation share one shuffle."""
    conversation_window = Window.partitionBy("conversation")
    ordered_window = conversation_window.orderBy(*_SORT_COLUMNS)
    numbered = rows.withColumns(
        {
            "place": row_number().over(ordered_window),
            "previous": lag(struct("turn", "role")).over(ordered_window),
            "size": F.count("*").over(conversation_window),
        }
    )
    first_position = F.min("place").over(
        Window.partitionBy("conversation", "role", "text")
    )
    pages = _pages(numbered.withColumn("first_place", first_position), page_rows)
    return _apply_repairs(_with_default_boundary_states(pages), planner, whole=True)


def _repair_multi_page(
    rows: DataFrame, planner: _RepairPlanner, page_rows: int, max_rows: int
) -> DataFrame:
    """Repair conversations of any ``size`` without collecting one into a single task."""
    numbered = stage(
        running_sum(rows, ["conversation"], _SORT_COLUMNS, lit(1), "place")
    )
    dedup_key = struct("conversation", "role", sha2("text", 256).alias("digest")).alias(
        "said"
    )
    keyed_rows = stage(numbered.select("conversation", "place", dedup_key))
    first_positions = keyed_rows.groupBy("said").agg(
        F.min("place").alias("first_place")
    )
    previous = numbered.selectExpr(
        "conversation", "place + 1 AS place", "(turn, role) AS previous"
    )
    numbered = numbered.join(
        lookup(keyed_rows, first_positions, ["said"]), ["conversation", "place"]
    )
    pages = stage(
        _pages(numbered.join(previous, ["conversation", "place"], "left"), page_rows)
    )

    summaries = pages.select(
        *_PAGE_KEY,
        apply_row_udf(planner.crossings, _TRANSITIONS_TYPE, "kinds").alias("step"),
    )
    states = _resolve_boundary_states(
        summaries, math.ceil(max_rows / page_rows), page_rows
    )
    return _apply_repairs(pages.join(states, _PAGE_KEY), planner, whole=False)


def _pages(rows: DataFrame, page_rows: int) -> DataFrame:
    """Detect faults and group rows by page. Needs ``place``, ``first_place`` and ``previous``."""
    last_char = right(rtrim("text", lit(WHITE_SPACE)), lit(1))
    fault = (
        when(col("ending") == "", BLANK)
        .when(col("first_place") < col("place"), DUPLICATE)
        .when(~col("ending").isin(*SENTENCE_TERMINATORS), TRUNCATED)
    )
    role_code = expr(
        f"if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '{search.OTHER_ROLE}')"
    )
    kind = concat(
        when(isnull("fault"), role_code)
        .when(col("fault") == TRUNCATED, upper(role_code))
        .otherwise(search.UNUSABLE),
        when(col("place") == col("size"), search.END).otherwise(""),
    )
    role_transition = expr("left(previous.role, 1) || left(role, 1)")
    skipped_turns = expr("greatest(try_subtract(turn, previous.turn) - 1, 0)")
    return (
        rows.withColumn("ending", last_char)
        .withColumn("fault", fault)
        .withColumn("kind", kind)
        .groupBy("conversation", expr(f"(place - 1) div {page_rows} AS page"))
        .agg(
            _collect_sorted("place", struct("kind", "role", "text")).alias("rows"),
            try_sum(skipped_turns).alias("gaps"),
            *(count_if(col("fault") == name).alias(name) for name in FAULTS),
            count_if(~role_transition.isin(*VALID_ROLE_TRANSITIONS)).alias("illegal"),
        )
        .withColumn("kinds", array_join("rows.kind", ""))
    )


def _resolve_boundary_states(
    pages: DataFrame, max_pages: int, run_length: int
) -> DataFrame:
    """Find each page's optimal ``source`` and ``target`` states from the ``step`` summaries.

    Each run of pages becomes one page of the next level, until a run covers a whole conversation.
    """
    runs = stage(
        pages.groupBy("conversation", expr(f"page div {run_length} AS run"))
        .agg(_collect_sorted("page", col("step")).alias("steps"))
        .withColumnRenamed("run", "page")
    )
    if max_pages <= run_length:
        runs = _with_default_boundary_states(runs)
    else:
        summaries = runs.select(
            *_PAGE_KEY,
            apply_row_udf(_compose_run_transitions, _TRANSITIONS_TYPE, "steps").alias(
                "step"
            ),
        )
        run_states = _resolve_boundary_states(
            summaries, math.ceil(max_pages / run_length), run_length
        )
        runs = runs.join(run_states, _PAGE_KEY)
    path = apply_row_udf(_find_run_path, _TRANSITIONS_TYPE, "steps", "source", "target")
    return runs.select(*_PAGE_KEY, posexplode(path).alias("place", "move")).selectExpr(
        "conversation",
        f"page * {run_length} + place AS page",
        "move.source",
        "move.target",
    )


def _compose_run_transitions(steps: list[list[dict]]) -> list[tuple]:
    return _serialize_transitions(search.crossings(_deserialize_steps(steps)))


def _find_run_path(steps: list[list[dict]], source: int, target: int) -> list[tuple]:
    return _serialize_transitions(
        EditPathSearch(_deserialize_steps(steps), target).cheapest(source)
    )


def _deserialize_steps(steps: list[list[dict]]) -> list[Step]:
    return [[Transition(**fields) for fields in step] for step in steps]


def _serialize_transitions(transitions: Iterable[Transition]) -> list[tuple]:
    return [(t.label, t.source, t.target, t.cost) for t in transitions]


def _with_default_boundary_states(pages: DataFrame) -> DataFrame:
    return pages.withColumns({"source": lit(search.START), "target": lit(search.START)})


def _apply_repairs(pages: DataFrame, planner: _RepairPlanner, whole: bool) -> DataFrame:
    def build_repaired_turn(turn: Column) -> Column:
        source_row = get("rows", turn.row)
        text = coalesce(source_row.text, lit(""))
        return struct(
            coalesce(turn.role, source_row.role).alias("role"), text.alias("text")
        )

    planned = pages.withColumn(
        "plan", apply_row_udf(planner.plan, _PLAN_TYPE, "kinds", "source", "target")
    )
    return planned.withColumn("cost", col("plan.cost")).select(
        "conversation.conv_id",
        "page",
        lit(whole).alias("whole"),
        transform("plan.turns", build_repaired_turn).alias("turns"),
        "plan.edits",
        *COUNT_COLUMNS,
    )


def _collect_sorted(order_by: str, value: Column) -> Column:
    return sort_array(collect_list(struct(order_by, value.alias("value"))))["value"]


def _audit_partition(pages: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, conv_pages in groupby(pages, itemgetter(0)):
        totals, audit, digest, separator = (
            [0] * len(COUNT_COLUMNS),
            [],
            hashlib.sha256(),
            "",
        )
        for _, edits, lines, *counts in conv_pages:
            totals = [total + (count or 0) for total, count in zip(totals, counts)]
            audit.append(edits)
            if lines:
                digest.update((separator + lines).encode())
                separator = "\n"
        yield conv_id, *totals, "".join(audit), digest.hexdigest()
