"""Reconstruct conversations from event logs and render them as training text.

An event log has (conv_id, seq, turn, kind, role, text) rows. ``seq`` orders a conversation's
events, and ``turn`` is the position of the message that an event applies to. The event kinds are:

- ``message`` starts a message with ``role`` and ``text``;
- ``delta`` appends streamed ``text`` to it;
- ``edit`` replaces its text;
- ``regenerate`` clears its text, so that subsequent deltas form a new response;
- ``delete`` removes it, until another ``message`` starts at that turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    floor,
    lit,
    make_valid_utf8,
    struct,
)

from hearthwalk.llm.batches import map_partition_rows
from hearthwalk.llm.texts import sanitize_text
from hearthwalk.operators.joins import lookup
from hearthwalk.operators.ordering import running_sum
from hearthwalk.sources.scratch import stage_and_measure

# Events with the same ``seq`` are applied in this order.
KINDS = MESSAGE, REGENERATE, EDIT, DELTA, DELETE = (
    "message regenerate edit delta delete".split()
)
TURNS_PER_PAGE = 512

# Sentinel kind added to page 0 when a conversation has other pages. Sorts before all real events.
_CONTINUED = 0

_MESSAGE_SCHEMA = pa.schema(
    {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_PAGE_FIELDS = {
    "page": "int64",
    "n_turns": "int64",
    "text": "string",
    "loss": pa.list_(_SPAN_TYPE),
}
_AUDIT_FIELDS = {
    "n_turns": "int64",
    "turns_sha256": "string",
    "loss_chars": "int64",
    "loss_sha256": "string",
    "formatted_chars": "int64",
}
_PAGE_SCHEMA = pa.schema({"conv_id": "int64", **_PAGE_FIELDS, "whole": "bool"})
_AUDIT_INPUT_COLUMNS = ("conv_id", "page", "text", "loss")
_PAGE_OR_AUDIT_SCHEMA = pa.schema(
    [
        *map(_PAGE_SCHEMA.field, _AUDIT_INPUT_COLUMNS),
        pa.field("audit", pa.struct(_AUDIT_FIELDS)),
    ]
)
_AUDIT_SCHEMA = pa.schema({"conv_id": "int64", **_AUDIT_FIELDS})


class Turn(NamedTuple):
    """A message after all of its events have been applied."""

    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``begin``, role, ``separator``, text, ``end`` and a newline.

    Markers inside a role or text are escaped with a backslash after their first character, and
    backslashes are doubled. This is reversible and prevents message content from injecting a turn.
    The loss mask covers the message text of the ``trained_roles``.
    """

    begin: str = "<turn>"
    separator: str = "<text>"
    end: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        markers = (self.begin, self.separator, self.end)
        if any(len(marker) < 2 or "\\" in marker for marker in markers):
            raise ValueError("a marker needs two characters or more, and no backslash")
        # Prevent a text's suffix and the marker that follows it from forming another marker.
        if any(marker[0] in other[1:] for marker in markers for other in markers):
            raise ValueError(
                "the first character of a marker may only stand first in markers"
            )

    def escape(self, text: str) -> str:
        """Escape markers and backslashes in ``text``."""
        return self._to_escape.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Reverse ``escape``."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted text and the (start, end) code point offsets of each loss span."""
        parts, loss_spans, offset = [], [], 0
        for turn in turns:
            header = f"{self.begin}{self.escape(turn.role)}{self.separator}"
            body = self.escape(turn.text)
            if turn.role in self.trained_roles:
                loss_spans.append(
                    (offset + len(header), offset + len(header) + len(body))
                )
            parts.append(f"{header}{body}{self.end}\n")
            offset += len(parts[-1])
        return "".join(parts), loss_spans

    def parse(self, formatted: str) -> list[Turn]:
        """Parse text produced by ``render`` back into turns."""
        return [
            Turn(*map(self.unescape, fields))
            for fields in self._turn.findall(formatted)
        ]

    @cached_property
    def _to_escape(self) -> re.Pattern:
        markers = (self.begin, self.separator, self.end)
        patterns = [
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in markers
        ]
        return re.compile("|".join([r"\\", *patterns]))

    @cached_property
    def _turn(self) -> re.Pattern:
        begin, separator, end = map(re.escape, (self.begin, self.separator, self.end))
        return re.compile(f"(?s){begin}(.*?){separator}(.*?){end}\n")


def format_conversations(
    event_log: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_page: int = TURNS_PER_PAGE,
    message_id: str | None = None,
) -> DataFrame:
    """Replay ``event_log`` and render the final messages in turn order.

    Returns (conv_id, page, n_turns, text, loss, whole). A conversation is the concatenation of its
    pages. All but very long ones have events only on page 0, which is then flagged ``whole``. Pages
    are replayed independently after one shuffle, so even an arbitrarily long conversation is
    distributed across the cluster. ``loss`` holds the (start, end) spans of a page's text to train
    on. If several messages can share a turn, pass the column that identifies them as
    ``message_id``; they are then ordered by final role and text. A page has at most
    ``turns_per_page`` messages: a conversation that would exceed this is paginated by rank instead.

    Events are deduplicated. Ties on ``seq`` are broken by ``KINDS`` order, role and text, and a
    null ``seq`` sorts first. Events with a null turn or an unknown kind are ignored. Null text is
    treated as empty; a null role keeps the current role, which is initially empty. If the
    ``message`` event is missing, the next event starts the message. Rows with a null ``conv_id``
    form a separate conversation, and pages with no remaining messages are omitted.
    """
    turn = col("turn").cast("bigint")
    events = event_log.select(
        col("conv_id").cast("bigint"),
        floor(turn / turns_per_page).alias("page"),
        "seq",
        array_position(lit(KINDS), col("kind")).alias("kind"),
        turn,
        (col(message_id) if message_id else lit(0)).alias("message"),
        make_valid_utf8("role").alias("role"),
        sanitize_text().alias("text"),
    ).filter("turn IS NOT NULL AND kind > 0")
    if message_id:
        events = _compact_skewed_conversations(events, turns_per_page)
    continued_ids = events.filter("page != 0").select("conv_id").distinct()
    sentinels = continued_ids.withColumns({"page": lit(0), "kind": lit(_CONTINUED)})
    all_events = events.unionByName(sentinels, allowMissingColumns=True)
    sorted_events = all_events.repartition("conv_id", "page").sortWithinPartitions(
        *events.columns
    )
    return map_partition_rows(
        sorted_events, partial(_pages, template=template), _PAGE_SCHEMA
    )


def audit_conversations(
    pages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the formatted ``pages`` and return one row of checksums per conversation.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text in the loss spans. A ``whole`` page is audited
    map-side, so only its checksums are shuffled. SHA-256 cannot be parallelized, so a single task
    streams the pages of a longer conversation, keeping one batch in memory at a time.
    """
    map_side_audit = partial(_audit_single_page_conversations, template=template)
    partial_audits = map_partition_rows(
        pages.select(*_AUDIT_INPUT_COLUMNS, "whole"),
        map_side_audit,
        _PAGE_OR_AUDIT_SCHEMA,
    )
    sorted_pages = partial_audits.repartition("conv_id").sortWithinPartitions(
        "conv_id", "page"
    )
    return map_partition_rows(
        sorted_pages, partial(_audit_partition, template=template), _AUDIT_SCHEMA
    )


def _compact_skewed_conversations(events: DataFrame, turns_per_page: int) -> DataFrame:
    """Replace the events of each conversation that has an oversized page with its final messages.

    Messages are hash-partitioned and replayed independently, then their rank becomes the new turn.
    """
    keyed_events = events.withColumn("conversation", struct("conv_id"))
    messages = keyed_events.select("conversation", "page", "turn", "message").distinct()
    page_sizes = messages.groupBy("conversation", "page").count()
    skewed_keys, metrics = stage_and_measure(
        page_sizes.filter(col("count") > turns_per_page).select("conversation"),
        pages=count("*"),
    )
    if not metrics["pages"]:
        return events
    skewed_events, other_events = (
        lookup(keyed_events, skewed_keys, ["conversation"], how).drop("conversation")
        for how in ("left_semi", "left_anti")
    )
    message_key = ("conv_id", "turn", "message")
    sorted_events = skewed_events.repartition(*message_key).sortWithinPartitions(
        *message_key, *events.columns
    )
    final_messages = map_partition_rows(sorted_events, _final_messages, _MESSAGE_SCHEMA)
    ranked = running_sum(
        final_messages, ["conv_id"], ["turn", "role", "text"], lit(1), "rank"
    )
    compacted_events = ranked.selectExpr(
        "conv_id",
        f"(rank - 1) div {turns_per_page} AS page",
        f"{KINDS.index(MESSAGE) + 1} AS kind",
        "rank AS turn",
        "role",
        "text",
    )
    return other_events.unionByName(compacted_events, allowMissingColumns=True)


@dataclass
class _MessageState:
    role: str = ""
    parts: list[str] = field(default_factory=list)
    deleted: bool = False

    def apply(self, kind: str, role: str | None, text: str) -> None:
        if role is not None:
            self.role = role
        if kind in (MESSAGE, DELETE):
            self.deleted = kind == DELETE
        if kind != DELTA:
            self.parts.clear()
        if kind not in (REGENERATE, DELETE):
            self.parts.append(text)


def _replay_events(events: Iterable[tuple]) -> tuple[list[tuple[int, str, str]], bool]:
    """Replay sorted events; return final (turn, role, text) rows and whether other pages exist."""
    states: dict[tuple, _MessageState] = {}
    has_other_pages = False
    for (*_, kind, turn, message_id, role, text), _duplicates in groupby(events):
        if kind == _CONTINUED:
            has_other_pages = True
        else:
            states.setdefault((turn, message_id), _MessageState()).apply(
                KINDS[kind - 1], role, text
            )
    final_messages = sorted(
        (turn, state.role, "".join(state.parts))
        for (turn, _), state in states.items()
        if not state.deleted
    )
    return final_messages, has_other_pages


def _final_messages(events: Iterable[tuple]) -> Iterator[tuple]:
    for (conv_id, *_), message_events in groupby(events, itemgetter(0, 4, 5)):
        yield from (
            (conv_id, *message) for message in _replay_events(message_events)[0]
        )


def _pages(events: Iterable[tuple], template: ChatTemplate) -> Iterator[tuple]:
    for (conv_id, page), page_events in groupby(events, itemgetter(0, 1)):
        messages, has_other_pages = _replay_events(page_events)
        if messages:
            text, loss_spans = template.render(
                Turn(role, text) for _, role, text in messages
            )
            yield conv_id, page, len(
                messages
            ), text, loss_spans, page == 0 and not has_other_pages


def _compute_checksums(pages: Iterable[tuple], template: ChatTemplate) -> tuple:
    """Compute the checksums and counts for one conversation. ``pages`` must be in page order."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, _, text, loss_spans, *_ in pages:
        formatted_chars += len(text)
        for turn in template.parse(text):
            n_turns += 1
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
        for span in loss_spans:
            unescaped = template.unescape(text[span["start"] : span["end"]])
            loss_chars += len(unescaped)
            loss_hash.update(unescaped.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _audit_single_page_conversations(
    pages: Iterable[tuple], template: ChatTemplate
) -> Iterator[tuple]:
    for *page, is_single_page in pages:
        yield (
            (*page[:2], None, None, _compute_checksums([page], template))
            if is_single_page
            else (*page, None)
        )


def _audit_partition(pages: Iterable[tuple], template: ChatTemplate) -> Iterator[tuple]:
    for conv_id, conv_pages in groupby(pages, itemgetter(0)):
        *first_page, precomputed = next(conv_pages)
        audit = (
            precomputed.values()
            if precomputed
            else _compute_checksums(chain([first_page], conv_pages), template)
        )
        yield conv_id, *audit
