"""A random forest trained with Spark ML and evaluated as a SQL expression.

Unlike a model's ``transform``, an expression can score the elements of an array within their row,
which avoids exploding the array and shuffling to regroup the elements.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array_repeat, col, from_json, lit, when


class Node(NamedTuple):
    """A tree node that branches to ``low`` if its feature is at most ``value``, else to ``high``.

    In a leaf, both branches point to the leaf itself and ``value`` is the predicted class.
    """

    feature: int
    value: float
    low: int
    high: int


@dataclass(frozen=True)
class Forest:
    """Trees that each vote 0 or 1, stored as data so that the query plan has a fixed size."""

    nodes: tuple[Node, ...]
    roots: tuple[int, ...]
    depth: int

    def vote(self, features: Column) -> Column:
        """Return the fraction of trees that predict 1, given a precomputed feature array."""
        field_types = ("int", "double", "int", "int")
        feature, value, low, high = map(_constant_array, zip(*self.nodes), field_types)

        def descend(node: Column, _: Column) -> Column:
            return when(features[feature[node]] <= value[node], low[node]).otherwise(
                high[node]
            )

        def add_vote(acc: Column, root: Column) -> Column:
            return (
                acc + value[aggregate(array_repeat(lit(0), self.depth), root, descend)]
            )

        votes = aggregate(_constant_array(self.roots, "int"), lit(0.0), add_vote)
        return votes / len(self.roots)


ALWAYS_POSITIVE_FOREST = Forest((Node(0, 1.0, 0, 0),), (0,), 0)


def _constant_array(values: tuple, kind: str) -> Column:
    return from_json(lit(json.dumps(values)), f"array<{kind}>")


def _parse_tree(lines: Iterator[str], nodes: list[Node]) -> int:
    """Parse a tree's ``toDebugString`` lines, append its nodes and return the root's index."""
    line = next(lines).strip()
    if split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line):
        low = _parse_tree(lines, nodes)
        next(lines)
        high = _parse_tree(lines, nodes)
        nodes.append(Node(int(split[1]), float(split[2]), low, high))
    else:
        nodes.append(
            Node(0, float(line.removeprefix("Predict: ")), len(nodes), len(nodes))
        )
    return len(nodes) - 1


def fit_forest(
    examples_df: DataFrame, n_trees: int, max_depth: int, seed: int = 0
) -> Forest:
    """Train a forest on a boolean ``label`` and a numeric ``features`` array; no nulls allowed."""
    classifier = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        seed=seed,
    )
    vector = array_to_vector("features").alias("features")
    model = classifier.fit(examples_df.select(vector, col("label").cast("double")))
    nodes: list[Node] = []
    roots = [
        _parse_tree(iter(tree.toDebugString.splitlines()[1:]), nodes)
        for tree in model.trees
    ]
    return Forest(tuple(nodes), tuple(roots), max_depth)
