"""Tests for event log replay and chat template round trips. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from hearthwalk.llm.chat import (
    KINDS,
    ChatTemplate,
    Turn,
    audit_conversations,
    format_conversations,
)
from tests.llm.corpus import table

EVENT_LOG_SCHEMA = (
    "conv_id long, seq long, turn long, kind string, role string, text string"
)
TEMPLATE = ChatTemplate()


@pytest.mark.parametrize(
    "template", [TEMPLATE, ChatTemplate("<|go|>", "[:", "<|stop|>")]
)
def test_template_prevents_marker_injection_and_round_trips(template):
    markers = [template.begin, template.separator, template.end]
    fragments = [
        *markers,
        *(m[:1] for m in markers),
        *(m[1:] for m in markers),
        *"\\\n 😀",
    ]
    rng = random.Random(0)
    for _ in range(500):
        texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(3)]
        turns = [Turn(texts[0], texts[1]), Turn("assistant", texts[2])]
        formatted, [(start, end)] = template.render(turns)
        assert [formatted.count(marker) for marker in markers] == [2, 2, 2]
        assert template.parse(formatted) == turns
        assert template.unescape(formatted[start:end]) == texts[2]


@pytest.mark.parametrize("end", ["x", "\\end", "###", "a<b"])
def test_rejects_markers_that_cannot_be_escaped(end):
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate(end=end)


def test_replays_deltas_edits_and_regenerations_into_final_messages(spark):
    log = [
        (1, 1, 0, "message", "user", "Helo"),
        (1, 2, 1, "message", "assistant", None),
        (1, 3, 1, "delta", None, "Par"),
        (1, 4, 0, "edit", None, "Hello"),
        (1, 5, 1, "regenerate", None, None),
        (1, 10, 1, "delta", None, "ha"),
        (1, 10, 1, "delta", None, "ha"),
        (1, 11, 1, "delta", None, "ha"),
        (1, 9, 1, "delta", None, "A"),
        (1, 12, 2, "message", "user", "oops"),
        (1, 13, 2, "delete", None, None),
        (1, 14, 2, "delta", None, "late"),
    ]
    [page] = format_conversations(table(spark, log, EVENT_LOG_SCHEMA)).collect()
    assert (
        page.text == "<turn>user<text>Hello</turn>\n<turn>assistant<text>Ahaha</turn>\n"
    )
    assert page.n_turns == 2 and [page.text[start:end] for start, end in page.loss] == [
        "Ahaha"
    ]


def test_handles_edge_case_events(spark):
    log = [
        (None, 1, 0, "message", None, None),
        (2, 1, 0, "delta", None, "c"),
        (2, 1, 0, "delta", None, "b"),
        (2, 1, 0, "message", "user", "a"),
        (2, None, 0, "message", "system", "lost"),
        (2, 2, None, "edit", None, "no turn"),
        (2, 3, 0, "rating", None, "unknown"),
        (2, 4, 0, None, None, "no kind"),
        (3, 1, 0, "delta", "assistant", "é" * 3_000_000),
        (4, 1, 0, "delete", None, None),
    ]
    pages = format_conversations(table(spark, log, EVENT_LOG_SCHEMA)).collect()
    assert {page.conv_id: TEMPLATE.parse(page.text) for page in pages} == {
        None: [("", "")],
        2: [("user", "abc")],
        3: [("assistant", "é" * 3_000_000)],
    }


def test_long_conversation_is_paginated_with_a_single_audit_row(large):
    turns = [Turn(("user", "assistant")[n % 2], f"\\</turn> {n}") for n in range(101)]
    log = [(7, -n, n - 3, "message", *turn) for n, turn in enumerate(turns)]
    pages = format_conversations(table(large, log, EVENT_LOG_SCHEMA), turns_per_page=10)
    rendered = TEMPLATE.render(turns)[0]
    texts = [page.text for page in pages.orderBy("page").collect()]
    assert len(texts) == 11 and "".join(texts) == rendered

    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(turn.text for turn in turns[1::2])
    turns_hash, loss_hash = (
        hashlib.sha256(t.encode()).hexdigest() for t in (transcript, loss_text)
    )
    expected = (7, 101, turns_hash, len(loss_text), loss_hash, len(rendered))
    assert audit_conversations(pages).collect() == [expected]


def test_messages_in_same_turn_are_sorted_by_final_role_and_text(spark):
    log = [
        (1, 1, 0, "message", "user", "a", "edited"),
        (1, 2, 0, "edit", None, "z", "edited"),
        (1, 3, 0, "message", "user", "b", "twin"),
        (1, 3, 0, "message", "user", "b", "twin"),
        (1, 3, 0, "message", "user", "b", None),
        (1, 4, 0, "message", "system", "s", "other role"),
        (1, 0, 1, "message", "assistant", "c", "twin"),
    ]
    [page] = format_conversations(
        table(spark, log, f"{EVENT_LOG_SCHEMA}, id string"), message_id="id"
    ).collect()
    assert "".join(turn.text for turn in TEMPLATE.parse(page.text)) == "sbbzc"


def reference_replay_events(log):
    """Replay (conv_id, seq, turn, kind, role, text, id) events into each conversation's turns."""
    messages = {}
    for conv_id, _, turn, kind, role, text, message_id in sorted(
        set(log), key=lambda row: row[1]
    ):
        old_role, old_text, is_visible = messages.get(
            (conv_id, turn, message_id), ("", "", True)
        )
        new_text = {"delta": old_text + text, "regenerate": "", "delete": ""}.get(
            kind, text
        )
        is_visible = {"message": True, "delete": False}.get(kind, is_visible)
        messages[conv_id, turn, message_id] = (
            old_role if role is None else role,
            new_text,
            is_visible,
        )
    conversations = {}
    for (conv_id, turn, _), (role, text, is_visible) in messages.items():
        if is_visible:
            conversations.setdefault(conv_id, []).append((turn, role, text))
    return {
        conv_id: [row[1:] for row in sorted(rows)]
        for conv_id, rows in conversations.items()
    }


@pytest.mark.parametrize("turns_per_page", [7, 512])
def test_random_logs_match_reference_with_and_without_page_overflow(
    large, turns_per_page
):
    rng = random.Random(0)
    roles = [None, "user", "assistant"]
    texts = ["", "a", "b", "<turn>", "é"]
    log = []
    for seq in range(3000):
        conv_id = rng.choice([None, 1, 2, 3])
        event = (
            rng.randrange(-3, 20),
            rng.choice(KINDS),
            rng.choice(roles),
            rng.choice(texts),
        )
        log += [(conv_id, seq, *event, rng.randrange(conv_id or 9))] * rng.choice(
            [1, 1, 2]
        )
    events = table(large, log, f"{EVENT_LOG_SCHEMA}, id int")
    actual = {}
    pages = format_conversations(events, turns_per_page=turns_per_page, message_id="id")
    for page in sorted(pages.collect(), key=lambda page: page.page):
        actual.setdefault(page.conv_id, []).extend(TEMPLATE.parse(page.text))
        assert page.n_turns <= turns_per_page
    assert actual == reference_replay_events(log)


def test_skewed_turn_is_distributed_across_partitions(large):
    log = large.range(100_000).selectExpr(
        "id",
        "1 conv_id",
        "0 seq",
        "0 turn",
        "'message' kind",
        "'user' role",
        "string(id) text",
    )
    pages = format_conversations(log, message_id="id").withColumn(
        "task", spark_partition_id()
    )
    pages = sorted(pages.collect())
    assert (
        max(page.n_turns for page in pages) == 512
        and len({page.task for page in pages}) == 4
    )
    texts = [turn.text for page in pages for turn in TEMPLATE.parse(page.text)]
    assert texts == sorted(map(str, range(100_000)))


def test_whole_flag_requires_single_page_and_audit_is_independent_of_page_size(large):
    turns = {1: [0, 9], 2: [0, 10], 3: [25], 4: [-1, 0], None: [1, 11]}
    log = [
        (conv, None, n, "message", "assistant", f"{n}")
        for conv in turns
        for n in turns[conv]
    ]
    pages = format_conversations(table(large, log, EVENT_LOG_SCHEMA), turns_per_page=10)
    assert pages.filter("whole").select("conv_id", "n_turns").collect() == [(1, 2)]
    audits = audit_conversations(pages).collect()
    assert [audit.n_turns for audit in audits].count(2) == 4 and len(audits) == 5
    longer_pages = format_conversations(table(large, log, EVENT_LOG_SCHEMA))
    assert set(audits) == set(audit_conversations(longer_pages).collect())


def test_empty_log_produces_no_conversations(spark):
    assert (
        audit_conversations(
            format_conversations(table(spark, [], EVENT_LOG_SCHEMA))
        ).collect()
        == []
    )
