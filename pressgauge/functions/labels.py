"""Output labels: threshold scales that bucket a measure, and static code mappings."""

import operator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pressgauge.functions.values import ColumnOrName, as_column, lookup

COMPARISONS = {"<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge}


@dataclass(frozen=True)
class ThresholdScale:
    """Labels a measure using the first matching ``(comparison, threshold, label)`` rule in ``steps``.

    Values that match no rule get ``rest``, and nulls get ``missing``.
    """

    steps: tuple[tuple[str, float, str], ...]
    rest: str
    missing: str | None = None

    def __call__(self, measure: ColumnOrName) -> Column:
        measure = as_column(measure)
        label_expr = F.when(measure.isNull(), self.missing)
        for comparison, threshold, label in self.steps:
            label_expr = label_expr.when(
                COMPARISONS[comparison](measure, threshold), label
            )
        return label_expr.otherwise(self.rest)

    @property
    def labels(self) -> list[str]:
        """The labels for non-null values, in rule order."""
        return [label for _, _, label in self.steps] + [self.rest]


# Event impact (Goldstein scale): stored labels, then display labels.
IMPACT_SCALE = ThresholdScale(
    (
        (">=", 5, "stabilisant"),
        (">=", 1, "légèrement_positif"),
        (">=", -1, "neutre"),
        (">=", -5, "déstabilisant"),
    ),
    rest="très_déstabilisant",
    missing="très_déstabilisant",
)
PUBLIC_IMPACT_SCALE = ThresholdScale(
    (
        (">=", 5, "Stabilisant"),
        (">=", 1, "Légèrement positif"),
        (">=", -1, "Neutre"),
        (">=", -5, "Déstabilisant"),
    ),
    rest="Très déstabilisant",
    missing="Très déstabilisant",
)

# Coverage tone: the labels stored in Gold, the fallback when Gold lacks that column, and the classifier's target.
SENTIMENT_SCALE = ThresholdScale(
    ((">", 2, "positif"), ("<", -2, "négatif")), rest="neutre", missing="neutre"
)
FALLBACK_SENTIMENT_SCALE = ThresholdScale(
    (("<=", -2, "négatif"), ("<=", 2, "neutre")), rest="positif"
)
SENTIMENT_CLASS_SCALE = ThresholdScale(
    ((">", 1, "Positif"), ("<", -1, "Négatif")), rest="Neutre", missing="Neutre"
)

# Alert levels for the z-scores of the weekly event count and the latest day's article count.
WEEKLY_ALERT_SCALE = ThresholdScale(
    ((">", 3, "Alerte"), (">", 2, "Vigilance"), ("<", -2, "Creux inhabituel")),
    rest="Normal",
)
DAILY_ALERT_SCALE = ThresholdScale(
    ((">=", 2, "ALERTE"), (">=", 1, "SURVEILLANCE")), rest="NORMAL"
)

# Status labels for the means of the three 0-100 scores.
STABILITY_STATUS_SCALE = ThresholdScale(
    ((">", 60, "Situation stable"), (">", 40, "Vigilance requise")),
    rest="Situation critique",
)
PRODUCT_STATUS_SCALE = ThresholdScale(
    (
        ("<", 20, "Critique"),
        ("<", 40, "Instable"),
        ("<", 60, "Fragile"),
        ("<", 80, "Stable"),
    ),
    rest="Très stable",
)
TENSION_LEVEL_SCALE = ThresholdScale(
    (("<", 25, "Faible"), ("<", 50, "Modéré"), ("<", 75, "Élevé")), rest="Très élevé"
)

# Percentage of conflict events per zone and per week.
ZONE_CONFLICT_SCALE = ThresholdScale(
    ((">", 40, "Eleve"), (">", 25, "Modere")), rest="Faible"
)
WEEKLY_CONFLICT_SCALE = ThresholdScale(
    ((">", 50, "Dominante conflictuelle"), (">", 30, "Mixte")),
    rest="Dominante cooperative",
)

# Mean tone between two actors.
TENSE_RELATION_LABEL = "Relation tendue"
RELATION_SCALE = ThresholdScale(
    (("<", -2, TENSE_RELATION_LABEL), (">", 2, "Cooperation")), rest="Relation neutre"
)

# Weekly alert levels that have a dedicated badge.
ALERT_BADGES = {"Alerte": "ALERTE", "Vigilance": "VIGILANCE"}

# The root codes of each thematic pillar.
PILLAR_ROOT_CODES = {
    "securite": ("18", "19", "20"),
    "economie": ("03", "04", "05", "06"),
    "social": ("11", "12", "14"),
}

# The four classes of cooperation and conflict.
QUAD_CLASSES = {
    1: "Coopération verbale",
    2: "Coopération matérielle",
    3: "Conflit verbal",
    4: "Conflit matériel",
}


def pillar(root_code: ColumnOrName) -> Column:
    """Map a root code to its thematic pillar. Matching is exact, so an unpadded ``3`` maps to ``autre``."""
    return lookup(
        root_code,
        {code: name for name, codes in PILLAR_ROOT_CODES.items() for code in codes},
        "autre",
    )


def quad_class_label(quad_class: ColumnOrName, unknown: str = "Inconnu") -> Column:
    """Map a quad class code to its cooperation or conflict label."""
    return lookup(as_column(quad_class).try_cast("int"), QUAD_CLASSES, unknown)


def alert_badge(level: ColumnOrName) -> Column:
    """Map a weekly alert level to its badge."""
    return lookup(level, ALERT_BADGES, "SIGNAL")
