"""Test edit search against brute force, and paged against unpaged repair, on synthetic chats."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from hearthwalk.llm.conversation_repair import (
    audit_repairs,
    count_repairs,
    repair_conversations,
    explode_repaired_turns,
)
from hearthwalk.llm.edit_search import END, START, EditCosts, EditPathSearch, path_cost
from tests.comparison import assert_rows, executed_plan
from tests.llm.corpus import table
from tests.llm.plain_repair import (
    apply_edits,
    reference_audit,
    find_edits_dp,
    find_edits_brute_force,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
# With the default costs, deleting is always cheaper than inserting, so the other settings
# make insertions cheap.
COSTS = [EditCosts(), EditCosts(3, 4, 1, 1), EditCosts(1, 1, 1, 0)]
ROLES = ["user", "assistant", "user", "assistant", "system", "tool", "agent", ""]


def make_malformed_conversation(rng, conv_id, num_turns):
    texts = ["", " \n", "Again.", "cut off"]
    return [
        (
            conv_id,
            rng.choice([None, n - 1, n, n, n, n, n + 3]),
            rng.choice(ROLES) if rng.random() < 0.3 else ROLES[n % 2],
            (
                rng.choice([*texts, f"no end {n}"])
                if rng.random() < 0.3
                else f"Turn {n}? "
            ),
        )
        for n in range(num_turns)
    ]


def reference_audits(rows, costs=EditCosts()):
    conversations = defaultdict(list)
    for conv_id, *row in rows:
        conversations[conv_id].append(row)
    return [
        reference_audit(conv_id, turns, costs)
        for conv_id, turns in conversations.items()
    ]


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Is there a pool?"),
        (1, 1, "user", "Is there a pool?"),
        (1, 2, "user", "Yes!\n"),
        (1, 5, "user", "And a saun"),
        (1, 6, "assistant", " "),
        (1, 7, "user", "Thanks."),
        (1, 8, "assistant", "Welcome."),
    ]
    [page] = repair_conversations(table(spark, rows, TURNS_SCHEMA)).collect()
    assert (page.edits, page.cost, page.whole) == ("KKDRDDKK", 7, True)
    assert (page.gaps, page.blank, page.duplicate, page.truncated, page.illegal) == (
        2,
        1,
        1,
        1,
        3,
    )
    messages = [row[2:] for row in rows]
    assert page.turns == [*messages[:2], ("assistant", "Yes!\n"), *messages[6:]]


@pytest.mark.parametrize("costs", COSTS)
def test_edits_match_first_min_cost_brute_force_solution(spark, costs):
    rng = random.Random(0)
    conversations = [
        [row[2:] for row in make_malformed_conversation(rng, n, 1 + n % 4)]
        for n in range(60)
    ]
    conversations += [
        [(a, "One."), (b, "Two.")] for a in set(ROLES) for b in set(ROLES)
    ]
    rows = [
        (n, turn, *row)
        for n, conv in enumerate(conversations)
        for turn, row in enumerate(conv)
    ]
    best = [find_edits_brute_force(conv, costs) for conv in conversations]
    assert [find_edits_dp(conv, costs) for conv in conversations] == best
    pages = repair_conversations(table(spark, rows, TURNS_SCHEMA), costs)
    assert_rows(
        pages.select("conv_id", "cost", "edits"), [(n, *b) for n, b in enumerate(best)]
    )


@pytest.mark.parametrize("costs, page_rows", list(zip(COSTS, [64, 5, 8])))
def test_paged_repair_matches_whole_conversation_repair(large, costs, page_rows):
    rng = random.Random(page_rows)
    sizes = {None: 150, -1: page_rows**2 if page_rows < 9 else 128}
    sizes |= {n: rng.randrange(1, 3 * page_rows) for n in range(60)}
    rows = [
        row
        for conv_id, size in sizes.items()
        for row in make_malformed_conversation(rng, conv_id, size)
    ]
    # Whether the system turn is kept depends on the last row, many pages later.
    for conv_id, final_turns in [
        (-2, [(99, "user", "So?"), (100, "assistant", "So.")]),
        (-3, []),
    ]:
        turns = [
            (0, "system", "Hi."),
            *((n, "user", "") for n in range(1, 90)),
            *final_turns,
        ]
        rows += [(conv_id, *row) for row in turns]
    pages = repair_conversations(table(large, rows, TURNS_SCHEMA), costs, page_rows)
    expected = reference_audits(rows, costs)
    assert_rows(audit_repairs(pages), expected)
    assert_rows(count_repairs(pages), [audit[:-2] for audit in expected])


def test_repaired_turns_are_numbered_without_gaps_across_pages(large):
    rng, costs = random.Random(1), COSTS[1]
    sizes = {None: 60, 1: 3, 2: 8, 3: 9, 4: 30}
    conversations = {
        conv_id: [row[2:] for row in make_malformed_conversation(rng, 0, size)]
        for conv_id, size in sizes.items()
    }
    conversations |= {
        5: [("user", " ")] * 20,
        6: [("user", "So?"), *[("user", "")] * 20, ("agent", "So.")],
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    expected = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(apply_edits(turns, find_edits_dp(turns, costs)[1]))
    ]
    assert_rows(
        explode_repaired_turns(
            repair_conversations(table(large, rows, TURNS_SCHEMA), costs, 8)
        ),
        expected,
    )


def test_long_conversation_with_one_turn_number_is_split_across_partitions(large):
    rows = [(1, 0, ROLES[n % 2], f"{n % 2500}.") for n in range(4000)]
    pages = repair_conversations(table(large, rows, TURNS_SCHEMA))
    actual = pages.select("edits", spark_partition_id().alias("task")).collect()
    assert (
        max(len(page.edits) for page in actual) == 64
        and len({page.task for page in actual}) > 1
    )
    assert_rows(audit_repairs(pages), reference_audits(rows))


def test_handles_nulls_and_very_long_texts(spark):
    rows = [
        (None, None, None, None),
        (None, None, None, "No role."),
        (None, -(2**62), "assistant", "é" * 3_000_000 + "!" + " " * 100_000),
        (2, None, "user", "A no-break space is no white space.\xa0"),
        (3, 2**62, "Üser", "😀."),
    ]
    audits = audit_repairs(repair_conversations(table(spark, rows, TURNS_SCHEMA)))
    assert_rows(audits, reference_audits(rows))


def test_short_conversations_shuffle_once_and_keep_text_in_jvm(spark, small_folder):
    turns = spark.read.parquet(f"{small_folder}/conversations.parquet")
    audits = audit_repairs(repair_conversations(turns))
    assert_rows(audits, reference_audits(turns.collect()))
    plan = executed_plan(repair_conversations(turns))
    [udf_node] = [
        line for line in plan.splitlines() if "Python" in line and "over_batch" in line
    ]
    assert plan.count("Exchange") == 1 and "text#" not in udf_node


def test_search_memoizes_failed_states():
    expansions = 0

    class CountingSearch(EditPathSearch):
        def _descend(self, *args):
            nonlocal expansions
            expansions += 1
            return super()._descend(*args)

    steps = [EditCosts().step(kind) for kind in "u" * 200 + END]
    assert path_cost(CountingSearch(steps, START).cheapest(START)) == 100
    # For each of the 101 cost bounds, each of a step's four states is expanded at most once.
    assert 201 < expansions <= 101 * 4 * 202


def test_empty_input_returns_no_pages(spark):
    assert (
        audit_repairs(repair_conversations(table(spark, [], TURNS_SCHEMA))).collect()
        == []
    )


def test_rejects_settings_that_prevent_termination(spark):
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)
    with pytest.raises(ValueError, match="page_rows"):
        repair_conversations(table(spark, [], TURNS_SCHEMA), page_rows=1)
