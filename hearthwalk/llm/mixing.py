"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of shuffled documents, repeated until it reaches its target size. A
document's virtual finish time is the cumulative queue size up to and including it, divided by that
target. The queues are merged by finish time and truncated at the budget, so every prefix of the
mixture has the target proportions.

A document that is large relative to its source would block the rest of its queue past the cutoff
(head-of-line blocking). It is split into packets with separate finish times, and may be truncated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    format_string,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_substr,
    sequence,
    struct,
    when,
    xxhash64,
)

from hearthwalk.llm.selection import explode_row_copies, row_key
from hearthwalk.llm.texts import sanitize_text, word_count
from hearthwalk.operators.joins import fits_broadcast, lookup
from hearthwalk.operators.ordering import number_rows, running_sum
from hearthwalk.sources.scratch import stage, stage_and_measure

MAX_EPOCHS = 3
TOLERANCE = 0.01

# Estimated size of one queue's cutoff in a hash table, excluding the source name.
_CUT_BYTES = 192


class SizedCorpus:
    """A corpus of (doc_id, text, source) ``docs`` with precomputed ``size`` (default: word count).

    A null or negative size counts as 0, and null is treated as a separate source. ``sources`` has
    one (source, source_size) row per source and is never collected, so it scales to any number.
    """

    def __init__(self, docs: DataFrame, size: Column | None = None) -> None:
        self.has_size = (
            sanitize_text().rlike(r"\S") if size is None else size.cast("bigint") > 0
        )
        size = greatest(word_count() if size is None else size, lit(0)).cast("bigint")
        self.docs = docs
        self.key = row_key("text", "source")
        # The serial column is only needed to distinguish exact duplicates.
        sizes = docs.select(self.key.alias("key"), "source", size.alias("size"))
        self.sizes = stage(sizes.withColumn("serial", monotonically_increasing_id()))
        self.sources, metrics = stage_and_measure(
            self.sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            total=F.sum("source_size"),
        )
        self.total_size: int = metrics["total"] or 0

    def cyclic_weights(self, cycle: Sequence[float]) -> DataFrame:
        """Return (source, weight), repeating ``cycle`` over sources by code point, nulls last."""
        numbered = number_rows(self.sources, [asc_nulls_last("source")], "number")
        index = ((col("number") - 1) % len(cycle)).cast("int")
        return numbered.select("source", get(lit(list(cycle)), index).alias("weight"))


@dataclass(frozen=True)
class Mixture:
    """The result of ``mix_sources``, exposed as a schedule, usage statistics or documents."""

    _corpus: SizedCorpus
    _candidates: DataFrame
    _taken: DataFrame
    _draw: Column

    def schedule(self) -> DataFrame:
        """Return (doc_id, source, epoch, start, size, offset) for each selected packet.

        ``offset`` gives the training order, and ``start`` is the total size of the document's
        earlier packets. Most documents are a single packet.
        """
        return self._taken.select(
            "key.doc_id", "source", "epoch", "start", "size", "offset"
        )

    def usage(self) -> DataFrame:
        """Return (doc_id, size, source_size, target, taken, times, source) for every corpus row.

        ``times`` includes partial copies.
        """
        columns = ["size", "source_size", "target", "taken", "times", "source"]
        return _with_allocations(self._candidates, self._taken).select(
            "key.doc_id", *columns
        )

    def documents(self) -> DataFrame:
        """Return the selected documents with all their columns, one row per copy in the mixture.

        A partial copy has its ``text`` truncated to the corresponding share of leading words.
        Documents ahead of a queue's last selected document get one more epoch than those behind it.
        Each document therefore only needs a join to its source's cutoff, and no text is shuffled if
        the cutoffs are small enough to broadcast.
        """
        corpus = self._corpus
        selected = stage(self._taken)
        sort_key = struct(self._draw.alias("draw"), "key")
        last_selected = F.max(struct("epoch", sort_key.alias("place"))).alias("cut")
        cutoffs, metrics = stage_and_measure(
            _with_queue_key(selected).groupBy("queue").agg(last_selected),
            size=F.sum(_CUT_BYTES + 2 * octet_length(col("queue").cast("string"))),
        )
        keyed = corpus.docs.filter(corpus.has_size).select(
            struct("source").alias("queue"),
            corpus.key.alias("key"),
            struct("*").alias("row"),
        )
        can_broadcast = fits_broadcast(cutoffs, metrics["size"] or 0)
        joined = lookup(
            keyed, broadcast(cutoffs) if can_broadcast else cutoffs, ["queue"]
        )
        at_cutoff = sort_key == col("cut.place")
        before_cutoff = sort_key < col("cut.place")
        repeats = array_repeat(lit(0), col("cut.epoch") + before_cutoff.cast("int"))
        full_copies = (
            joined.filter(~at_cutoff).select("row", explode(repeats)).select("row.*")
        )

        cutoff_rows, cutoff_packets = (
            lookup(df, cutoffs.select("cut.place.key"), ["key"], "left_semi")
            for df in (self._candidates, selected)
        )
        allocations = _with_allocations(cutoff_rows, cutoff_packets)
        return full_copies.union(
            self._served(joined.filter(at_cutoff).select("row.*"), allocations)
        )

    def _served(self, docs: DataFrame, allocations: DataFrame) -> DataFrame:
        """Expand ``docs`` into full and partial copies using each row's ``taken`` and ``times``."""
        sums = (F.sum(name).alias(name) for name in ("times", "taken"))
        copy_counts = allocations.groupBy("key", "size").agg(
            count("*").alias("rows"), *sums
        )
        copies = explode_row_copies(docs, self._corpus.key, copy_counts)
        n_words = expr(r"regexp_count(row.text, r'\S+') * (taken % size) div size")
        prefix = regexp_substr(
            "row.text", format_string(r"^(?:\s*+\S++){%d}+", n_words)
        )
        is_partial = expr("copy = times AND taken % size > 0")
        text = when(is_partial, prefix).otherwise(col("row.text"))
        return copies.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )


def mix_sources(
    corpus: SizedCorpus,
    weights: DataFrame,
    budget: int,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    tolerance: float = TOLERANCE,
) -> Mixture:
    """Build a mixture of total size ``budget``, or as much as ``max_epochs`` allows.

    Targets come from ``compute_source_targets``. Packet size is capped at ``tolerance`` times the
    source's target, rounded up, and each source deviates from its target by less than that. At most
    one copy of one document per source is truncated.

    A document is selected at most ``max_epochs`` times, and repeats only after a full epoch of its
    source. Documents of size 0 are never selected. Duplicate rows and rows with a null id are
    treated like any other. A hash of ``seed`` and the row sets the shuffle order and breaks ties in
    finish time, so results are deterministic. Both running sums use equal-sized partitions,
    regardless of skew between sources.
    """
    if not 0 < tolerance <= 1:
        raise ValueError("tolerance must be above 0, and at most 1")
    targets = _with_queue_key(
        compute_source_targets(corpus.sources, weights, budget, max_epochs)
    ).drop("source")
    shuffle_order = [xxhash64(lit(seed), "key"), "key", "serial"]
    queues = running_sum(
        corpus.sizes, ["source"], shuffle_order, col("size"), "queue_end"
    )
    candidates = stage(
        lookup(_with_queue_key(queues), targets, ["queue"]).drop("queue")
    )
    packet_starts_sql = "sequence(0L, least(size, ceil(target) - waited) - 1, longest)"
    packets = (
        candidates.filter("size > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("waited", expr("epoch * source_size + queue_end - size"))
        .filter("waited < target")
        .withColumn("longest", ceil(tolerance * col("target")))
        .withColumn("start", explode(expr(packet_starts_sql)))
        .withColumn("size", expr("least(longest, size - start)"))
        .withColumn("finish", expr("(waited + start + size) / target"))
        .select("key", "serial", "source", "epoch", "start", "size", "finish")
    )
    selected = (
        running_sum(packets, [], ["finish", *shuffle_order], col("size"), "mix_end")
        .withColumn("offset", col("mix_end") - col("size"))
        .filter(col("offset") < budget)
        .withColumn("size", least("size", budget - col("offset")))
    )
    return Mixture(corpus, candidates, selected, shuffle_order[0])


def compute_source_targets(
    sources: DataFrame, weights: DataFrame, budget: int, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """Allocate ``budget`` by (source, weight) ``weights`` and return (source, source_size, target).

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed
    by weight until no target exceeds its cap. A source without a positive, finite weight gets a
    target of 0. A source listed more than once uses its maximum weight.
    """
    if max_epochs < 1 or budget < 0:
        raise ValueError("max_epochs must be positive, and budget not negative")
    valid_weights = weights.selectExpr("source", "double(weight) AS weight").filter(
        "weight > 0 AND weight < double('inf')"
    )
    max_weights = (
        _with_queue_key(valid_weights)
        .groupBy("queue")
        .agg(F.max("weight").alias("weight"))
    )
    weighted = stage(
        _with_queue_key(sources)
        .join(max_weights, "queue", "left")
        .fillna({"weight": 0.0})
    )
    weight = col("weight")
    cap = (max_epochs * col("source_size")).cast("double")

    # Water-filling: raise the size per unit of weight until no further source reaches its cap.
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= size_per_weight * weight)
        aggs = (
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        )
        n_capped, capped_size, uncapped_weight = weighted.agg(*aggs).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        size_per_weight = (budget - (capped_size or 0)) / uncapped_weight
        prev_n_capped = n_capped
    return weighted.select(
        "source", "source_size", least(cap, size_per_weight * weight).alias("target")
    )


def _with_allocations(candidates: DataFrame, packets: DataFrame) -> DataFrame:
    allocations = packets.groupBy("serial").agg(
        F.sum("size").alias("taken"), count_if(col("start") == 0).alias("times")
    )
    return candidates.join(allocations, "serial", "left").fillna(0, ["taken", "times"])


def _with_queue_key(df: DataFrame) -> DataFrame:
    """Add ``queue``, a null-safe join key that wraps the source in a struct."""
    return df.withColumn("queue", struct("source"))
