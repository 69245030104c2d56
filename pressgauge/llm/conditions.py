"""Parse threshold conditions from fitted MLlib trees, combine them into rules and render them as Spark SQL."""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

# Matches the split and leaf lines of an MLlib model's debug string, which lists nodes depth-first.
TREE_LINE_PATTERN = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<value>\S+)"
)


@dataclass(frozen=True, order=True)
class Condition:
    """The predicate ``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def sql(self, struct_name: str) -> str:
        """Render the condition as a SQL predicate on a field of the named struct."""
        return f"{struct_name}.{self.feature} {'>' if self.above else '<='} {self.threshold!r}D"


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    @classmethod
    def of(cls, conditions: Iterable[Condition]) -> Self:
        """Build a simplified rule, keeping only the tightest lower and upper bound for each feature."""
        loosest_first = sorted(
            conditions,
            key=lambda bound: bound.threshold if bound.above else -bound.threshold,
        )
        return cls(
            tuple(
                sorted(
                    {
                        (bound.feature, bound.above): bound for bound in loosest_first
                    }.values()
                )
            )
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions)) or "always"

    def sql(self, struct_name: str) -> str:
        """Render the rule as a SQL predicate on the fields of the named struct."""
        return (
            "("
            + (
                " AND ".join(
                    condition.sql(struct_name) for condition in self.conditions
                )
                or "true"
            )
            + ")"
        )


@dataclass(frozen=True)
class Split:
    """An internal decision tree node that splits on a numeric feature. Leaves are plain floats."""

    feature: str
    threshold: float
    below: "Split | float"
    above: "Split | float"


def parse_trees(model, features: Sequence[str]) -> list[Split | float]:
    """Parse the trees of an MLlib ensemble from its public ``toDebugString``."""

    def parse_node(lines: Iterator[re.Match]) -> Split | float:
        line = next(lines)
        if line["value"]:
            return float(line["value"])
        return Split(
            features[int(line["feature"])],
            float(line["threshold"]),
            parse_node(lines),
            parse_node(lines),
        )

    lines = TREE_LINE_PATTERN.finditer(model.toDebugString)
    return [parse_node(lines) for _ in model.treeWeights]


def iter_tree_rules(
    node: Split | float, prefix: tuple[Condition, ...] = ()
) -> Iterator[Rule]:
    """Yield the decision path to each non-root node as a rule."""
    if isinstance(node, Split):
        for above, child in ((False, node.below), (True, node.above)):
            path = (*prefix, Condition(node.feature, above, node.threshold))
            yield Rule.of(path)
            yield from iter_tree_rules(child, path)


def tree_to_sql(node: Split | float, struct_name: str) -> str:
    """Render the tree's prediction as a SQL expression over the fields of the named struct."""
    if not isinstance(node, Split):
        return f"{node!r}D"
    predicate = Condition(node.feature, False, node.threshold).sql(struct_name)
    return f"if({predicate}, {tree_to_sql(node.below, struct_name)}, {tree_to_sql(node.above, struct_name)})"
