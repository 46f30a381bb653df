"""Detect and redact credentials with high-recall patterns and a random forest classifier.

Each candidate is scored independently to filter out false positives, and overlapping accepted spans
are merged. The forest is trained with Spark ML and compiled to a single SQL expression, so a scan
is a projection that runs in the JVM, with no Python on the executors and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit, xxhash64

from hearthwalk.llm import secret_candidates as candidates
from hearthwalk.llm.secret_candidates import let
from hearthwalk.llm.secret_features import (
    CHARS_AFTER,
    CHARS_BEFORE,
    DICTIONARY,
    feature_expressions,
)
from hearthwalk.sources.scratch import new_scratch_path, stage, stage_and_measure

THRESHOLD = 0.5
REDACTION_MARKER = "[SECRET]"
MAX_TRAINING_FINDINGS = 200_000


@dataclass(frozen=True)
class SecretForest:
    """A random forest whose ``trees`` are SQL expressions over the feature array ``x``."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]

    @classmethod
    def from_model(
        cls,
        spark: SparkSession,
        model: RandomForestClassificationModel,
        dictionary: Sequence[str] = DICTIONARY,
    ) -> SecretForest:
        """Compile a ``model`` trained on ``build_feature_array`` features to SQL.

        The model's depth bounds the number of nodes collected to the driver.
        """
        model_path = new_scratch_path(spark, "forest")
        model.save(model_path)
        node_rows = (
            spark.read.parquet(f"{model_path}/data")
            .select("treeID", "nodeData.*")
            .collect()
        )
        nodes = {(node.treeID, node.id): node for node in node_rows}

        def compile_node(tree_id: int, node_id: int) -> str:
            node = nodes[tree_id, node_id]
            if node.leftChild < 0:
                return f"{node.impurityStats[1] / sum(node.impurityStats)!r}D"
            condition = f"x[{node.split.featureIndex}] <= {node.split.leftCategoriesOrThreshold[0]!r}D"
            return f"if({condition}, {compile_node(tree_id, node.leftChild)}, {compile_node(tree_id, node.rightChild)})"

        return cls(
            tuple(compile_node(tree_id, 0) for tree_id in range(model.getNumTrees)),
            tuple(dictionary),
        )

    def score(self, finding_sql: str) -> str:
        """Return SQL for the trees' mean probability that a finding struct is a credential."""
        mean_sql = f"aggregate(array({', '.join(self.trees)}), 0D, (a, b) -> a + b) / {len(self.trees)}"
        return let("x", _features(finding_sql, self.dictionary), mean_sql)


def build_feature_array(dictionary: Sequence[str] = DICTIONARY) -> Column:
    """The array of features of a (value, before, after, path) row, in which nulls are empty."""
    before_sql = f"substr(before, -{CHARS_BEFORE})"
    after_sql = f"substr(after, 1, {CHARS_AFTER})"
    return expr(
        _features(_finding_struct_sql("value", before_sql, after_sql), dictionary)
    )


def train_secret_forest(
    findings: DataFrame,
    trees: int = 24,
    max_depth: int = 12,
    dictionary: Sequence[str] = DICTIONARY,
    max_findings: int = MAX_TRAINING_FINDINGS,
    seed: int = 0,
) -> SecretForest:
    """Train a forest on labelled (value, before, after, path, is_secret) ``findings``.

    Uses at most ``max_findings`` distinct rows, sampled by hash. Unlabelled rows are ignored, and
    other nulls are treated as empty strings. Unless both classes are present, the forest returns
    a constant score: 0 if only the negative class is present, and 1 otherwise.
    """
    examples_df, label_stats = stage_and_measure(
        findings.select(
            "value", "before", "after", "path", col("is_secret").cast("double")
        )
        .filter("is_secret IN (0, 1)")
        .distinct()
        .withColumn("draw", xxhash64(lit(seed), "*"))
        .orderBy("draw")
        .limit(max_findings),
        least=F.min("is_secret"),
        greatest=F.max("is_secret"),
    )
    if label_stats["least"] == label_stats["greatest"]:
        return SecretForest(
            ("0D" if label_stats["greatest"] == 0 else "1D",), tuple(dictionary)
        )

    # Bagging samples by row position, so one sorted partition gives the same forest on any cluster.
    training_df = stage(
        examples_df.withColumn("x", build_feature_array(dictionary))
    ).coalesce(1)
    training_df = training_df.sortWithinPartitions("draw").withColumn(
        "features", array_to_vector("x")
    )
    classifier = RandomForestClassifier(
        labelCol="is_secret",
        numTrees=trees,
        maxDepth=max_depth,
        minInstancesPerNode=3,
        featureSubsetStrategy="0.6",
        seed=seed,
    )
    return SecretForest.from_model(
        findings.sparkSession, classifier.fit(training_df), dictionary
    )


def score_candidates(
    docs: DataFrame, forest: SecretForest, path: str = "source"
) -> DataFrame:
    """Score each candidate in (doc_id, text) ``docs``, in a format suited to labelling and training.

    Returns one (doc_id, start, length, score, value, before, after, path) row per candidate, where
    ``start`` is a zero-based code point offset. Candidates may overlap. ``path`` names the column
    holding the document's source, which is null if unknown. Null and empty texts yield no
    candidates, and duplicate input rows yield duplicate candidates.
    """
    return _build_report(docs, _scored_spans_sql(forest), path)


def find_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str = "source",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the ``score_candidates`` rows scoring at least ``threshold``, with overlaps merged."""
    return _build_report(docs, _secret_spans_sql(forest, threshold), path)


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str = "source",
    threshold: float = THRESHOLD,
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """Replace each span of ``text`` that ``find_secrets`` detects with ``marker``.

    All rows and other columns are preserved. Texts without secrets, including null and empty
    texts, are unchanged.
    """
    replace_sql = (
        f"if(size(secrets) = 0, given, {candidates.replaced('secrets', marker)})"
    )
    redacted_sql = let("secrets", _secret_spans_sql(forest, threshold), replace_sql)
    return docs.withColumn("text", _document_expr(redacted_sql, path))


def _scored_spans_sql(forest: SecretForest) -> str:
    score_sql = forest.score(_finding_struct_sql(*candidates.surroundings("span")))
    scored_span_sql = (
        f"named_struct('start', span.start, 'end', span.end, 'score', {score_sql})"
    )
    return f"transform({candidates.candidate_spans()}, span -> {scored_span_sql})"


def _secret_spans_sql(forest: SecretForest, threshold: float) -> str:
    return candidates.merged(
        f"filter({_scored_spans_sql(forest)}, span -> span.score >= {threshold!r}D)"
    )


def _build_report(docs: DataFrame, spans_sql: str, path: str) -> DataFrame:
    rows_sql = f"""zip_with(reported, {candidates.char_start_offsets("reported")}, (span, start) ->
        named_struct('start', bigint(start), 'score', span.score,
            'found', {_finding_struct_sql(*candidates.surroundings("span"))}))"""
    findings_df = docs.select(
        "doc_id", inline(_document_expr(let("reported", spans_sql, rows_sql), path))
    )
    length_sql = "bigint(length(found.value)) AS length"
    return findings_df.selectExpr("doc_id", "start", length_sql, "score", "found.*")


def _document_expr(body_sql: str, path: str) -> Column:
    """Wrap ``body_sql`` with a document's ``given``, ``text``, ``bytes`` and ``path`` bindings."""
    quoted_path_col = "`" + path.replace("`", "``") + "`"
    return expr(
        let(
            "path",
            quoted_path_col,
            let("given", "text", candidates.bind_text("given", body_sql)),
        )
    )


def _finding_struct_sql(value_sql: str, before_sql: str, after_sql: str) -> str:
    return f"""named_struct('value', coalesce({value_sql}, ''), 'before', coalesce({before_sql}, ''),
        'after', coalesce({after_sql}, ''), 'path', coalesce(string(path), ''))"""


def _features(finding_sql: str, dictionary: Sequence[str]) -> str:
    features_sql = ", ".join(
        f"double({sql})" for sql in feature_expressions(dictionary).values()
    )
    return let("found", finding_sql, f"array({features_sql})")
