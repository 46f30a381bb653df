"""Reader for JSON dumps of externally trained boosted trees.

The file is an array of root nodes. A leaf has the fields ``nodeid`` and ``leaf`` (its value). A
split has ``nodeid``, ``split`` (one of ``FEATURES``), ``split_condition``, the child ids ``yes``
(below the threshold) and ``no``, and both child nodes in ``children``. Other fields are ignored.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from hearthwalk.models.trees import LEAF
from hearthwalk.operators.features import FEATURES
from hearthwalk.sources.schemas import MODEL_NODES
from hearthwalk.sources.scratch import stage_and_measure

# A node's id in the table is its tree index * IDS_PER_TREE + its nodeid in the file.
IDS_PER_TREE = 2**32

_INVALID_FORMAT_MESSAGE = "the file is not a JSON array of trees"
_PARSE_RESULT_SCHEMA = to_arrow_schema(MODEL_NODES).append(
    pa.field("problem", pa.string())
)
# Matches a string literal, a brace, or the text between them.
_JSON_TOKEN_PATTERN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"?|[{}]|[^"{}]+')


class InvalidModel(ValueError):
    """Raised when a model file does not describe complete trees over the known features."""


def read_trees(spark: SparkSession, path: str) -> DataFrame:
    """Read a model file into a node table for ``score_propensity``, numbering trees from 0.

    Model size does not grow with the data, so a single task parses it in one pass at any depth.
    """
    files = spark.read.text(path, wholetext=True)
    nodes, metrics = stage_and_measure(
        files.mapInArrow(_read_files, from_arrow_schema(_PARSE_RESULT_SCHEMA)),
        nodes=count("node_id"),
        problem=F.min("problem"),
    )
    if metrics["problem"] or not metrics["nodes"]:
        raise InvalidModel(f"{path}: {metrics['problem'] or _INVALID_FORMAT_MESSAGE}")
    return nodes.drop("problem")


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in batch["value"].to_pylist():
            try:
                rows = list(_node_rows(*_flatten_json_objects(text)))
            except InvalidModel as error:
                rows = [{"problem": str(error)}]
            yield pa.RecordBatch.from_pylist(rows, _PARSE_RESULT_SCHEMA)


def _flatten_json_objects(text: str) -> tuple[object, list[dict]]:
    """Parse ``text`` into its top-level value and a flat list of all its JSON objects.

    Each object is replaced by an ``{"at": index}`` reference into the list. Parsing one level at a
    time keeps deep trees from hitting the JSON parser's recursion limit.
    """
    stack, objects = [[]], []
    try:
        for token in _JSON_TOKEN_PATTERN.findall(text):
            if token == "{":
                stack.append([])
            stack[-1].append(token)
            if token == "}" and len(stack) > 1:
                objects.append(json.loads("".join(stack.pop())))
                stack[-1].append(json.dumps({"at": len(objects) - 1}))
        return json.loads("".join(map("".join, stack))), objects
    except json.JSONDecodeError as error:
        raise InvalidModel(f"{_INVALID_FORMAT_MESSAGE}: {error.msg}") from error


def _node_rows(document: object, objects: list[dict]) -> Iterator[dict]:
    def resolve_refs(value: object) -> list[dict]:
        entries = value if isinstance(value, list) else []
        return [
            objects[entry["at"]] if isinstance(entry, dict) else {} for entry in entries
        ]

    for tree_id, root in enumerate(resolve_refs(document)):
        stack, seen = [(root, 0)], set()
        while stack:
            node, depth = stack.pop()
            node_id = node.get("nodeid")
            is_split = node.get("split") is not None
            children = resolve_refs(node.get("children")) if is_split else []
            if error := _get_node_error(node, is_split, children):
                raise InvalidModel(f"tree {tree_id}, node {node_id}: {error}")
            if node_id in seen:
                raise InvalidModel(f"tree {tree_id}: the nodeid {node_id} is repeated")
            seen.add(node_id)
            stack += [(child, depth + 1) for child in children]
            yield {
                "node_id": tree_id * IDS_PER_TREE + node_id,
                "tree_id": tree_id,
                "node_depth": depth,
                "feature_index": FEATURES.index(node["split"]) if is_split else LEAF,
                "node_value": float(node["split_condition" if is_split else "leaf"]),
                "yes_id": tree_id * IDS_PER_TREE
                + (node["yes"] if is_split else node_id),
                "no_id": tree_id * IDS_PER_TREE + (node["no"] if is_split else node_id),
            }


def _get_node_error(node: dict, is_split: bool, children: list[dict]) -> str | None:
    node_id = node.get("nodeid")
    value = node.get("split_condition" if is_split else "leaf")
    if type(node_id) is not int or not 0 <= node_id < IDS_PER_TREE:
        return "no usable nodeid"
    if is_split and node["split"] not in FEATURES:
        return f"unknown feature {node['split']}"
    if type(value) not in (int, float) or not abs(value) <= sys.float_info.max:
        return "no finite leaf or split_condition"
    expected = [node.get("yes"), node.get("no")]
    actual = [child.get("nodeid") for child in children]
    if is_split and (
        {*map(type, expected)} != {int} or actual not in (expected, expected[::-1])
    ):
        return "a child is missing, or is neither yes nor no"
    return None
