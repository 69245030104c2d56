"""Detect and redact PII: email addresses, IP addresses, payment card numbers and phone numbers.

Strict patterns match spans that are always accepted (``certain``). High-recall patterns generate more candidates, such
as national phone formats, obfuscated addresses and IPv6, which gradient-boosted trees classify by format and context
words. The trees are compiled into a column expression, so detection takes one scan without Python UDFs or a shuffle.
"""

from dataclasses import dataclass
from functools import lru_cache

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressgauge.execution import TaskRowLimits, cached, repartition_and_sort
from pressgauge.functions.names import unique_column_name
from pressgauge.functions.values import ColumnOrName, lookup
from pressgauge.llm.columns import (
    bind_once,
    make_struct,
    text_or_empty,
    with_expensive_column,
    with_struct_fields,
)
from pressgauge.llm.conditions import Split, parse_trees, tree_to_sql
from pressgauge.llm.pii_candidates import (
    FEATURES,
    find_candidate_spans,
    find_strict_spans,
    kind_index,
)
from pressgauge.llm.pii_examples import generate_synthetic_examples
from pressgauge.llm.spans import replace_spans, with_covered_offset
from pressgauge.sources.scratch import materialize

CANDIDATES_PER_TASK = TaskRowLimits(fewest=100_000, most=1_000_000)


@dataclass(frozen=True)
class BoostingSettings:
    """Training settings. One in ``calibration_fold`` texts is held out to calibrate a threshold for each PII kind.

    The threshold is the lowest score that is at least ``min_score`` and achieves the target ``precision``.
    """

    trees: int = 12
    depth: int = 6
    learning_rate: float = 0.5
    calibration_fold: int = 4
    precision: float = 0.98
    min_score: float = 0.5
    seed: int = 42


@dataclass(frozen=True)
class PiiDetector:
    """Weighted ``trees`` and per-kind score ``thresholds``. Candidates whose kind has no threshold are rejected."""

    trees: tuple[tuple[float, Split | float], ...]
    thresholds: dict[str, float]

    def score_sql(self, candidate: str) -> str:
        """Build SQL for the PII probability of the named feature struct. MLlib's margin is half the log odds."""
        margin = (
            " + ".join(
                f"{weight!r}D * {tree_to_sql(tree, candidate)}"
                for weight, tree in self.trees
            )
            or "0D"
        )
        return f"1 / (1 + exp(-2 * ({margin})))"

    def find(self, docs: DataFrame, text: ColumnOrName = "text") -> DataFrame:
        """Add ``spans`` (kind, start, end, score, certain) for each full text, sorted by start, then longest first.

        Includes all strict matches, with score 1, and the accepted candidates that are not nested in another span.
        Candidates with identical offsets are deduplicated by highest score, then by kind in sort order. Null or empty
        text has no spans.
        """
        text = text_or_empty(text)
        temp_col = unique_column_name(docs, "candidates")
        fields = (
            f"c.kind, c.start, c.end, {self.score_sql('c')} AS score, false AS certain"
        )
        scored = F.expr(f"transform({temp_col}, c -> struct({fields}))")
        accepted_spans = F.filter(
            scored,
            lambda span: span.score >= lookup(span.kind, self.thresholds, F.lit(None)),
        )
        strict_spans = F.transform(
            find_strict_spans(text),
            lambda span: span.withField("score", F.lit(1.0)).withField(
                "certain", F.lit(True)
            ),
        )
        spans = _drop_nested_spans(F.concat(strict_spans, accepted_spans))
        return with_struct_fields(
            with_expensive_column(docs, temp_col, find_candidate_spans(text)),
            make_struct(spans=spans),
        ).drop(temp_col)

    def redact(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Replace each span in ``text`` with its kind, e.g. ``<EMAIL>``. Nulls and texts without PII are unchanged."""
        backup_col = unique_column_name(docs, "spans")
        detected = self.find(docs.withColumnRenamed("spans", backup_col), text)
        redacted = replace_spans(
            F.col(text), F.col("spans"), lambda span: F.format_string("<%S>", span.kind)
        )
        return (
            with_expensive_column(detected, text, redacted)
            .drop("spans")
            .withColumnRenamed(backup_col, "spans")
        )


def fit_detector(
    labelled: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> PiiDetector:
    """Fit a detector on all rows of ``text`` and ground-truth ``spans`` (kind, start, end).

    A candidate is positive if it exactly matches a ground-truth span. Null ``spans`` are treated as empty. Without
    both positive and negative training examples, the detector finds only strict matches.
    """
    candidates = labelled.select(
        "text",
        "spans",
        F.explode(find_candidate_spans(text_or_empty("text"))).alias("candidate"),
    )
    candidate = F.col("candidate")
    is_match = F.exists(
        "spans",
        lambda s: (s.kind == candidate.kind)
        & (s.start == candidate.start)
        & (s.end == candidate.end),
    )
    examples = candidates.select(
        "candidate",
        F.coalesce(is_match, F.lit(False)).cast("int").alias("label"),
        F.xxhash64(F.lit(settings.seed), "text").alias("draw"),
    )
    examples = materialize(examples, "candidates")
    is_holdout = F.col("draw") % settings.calibration_fold == 0

    trees = _fit_boosted_trees(examples.filter(~is_holdout), settings)
    if not trees:
        return PiiDetector((), {})
    score = F.expr(PiiDetector(trees, {}).score_sql("candidate"))
    scored = examples.filter(is_holdout).select(
        "candidate.kind", "label", score.alias("score")
    )
    return PiiDetector(
        trees, calibrate_thresholds(scored, settings.precision, settings.min_score)
    )


@lru_cache(maxsize=1)
def default_detector(spark: SparkSession) -> PiiDetector:
    """Fit a detector on the built-in synthetic examples. It is corpus-independent, so it is cached per session."""
    return fit_detector(generate_synthetic_examples(spark))


def calibrate_thresholds(
    scored: DataFrame, min_precision: float, min_score: float
) -> dict[str, float]:
    """Return each ``kind``'s lowest threshold, in steps of 0.01, that meets ``min_precision`` and ``min_score``."""
    bins = scored.groupBy("kind", (F.floor(F.col("score") * 100) / 100).alias("level"))
    bins = bins.agg(F.sum("label").alias("true"), F.count("*").alias("all"))
    window = Window.partitionBy("kind").orderBy(F.desc("level"))
    precision_curve = bins.withColumn(
        "precision", F.sum(bins["true"]).over(window) / F.sum(bins["all"]).over(window)
    )
    eligible = precision_curve.filter(
        (F.col("precision") >= min_precision) & (F.col("level") >= min_score)
    )
    return dict(sorted(eligible.groupBy("kind").min("level").collect()))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end``, sorted by kind (email, ip, card, phone), then start."""
    keyed = F.transform(
        spans,
        lambda s: make_struct(
            rank=kind_index(s.kind), start=s.start, end=s.end, kind=s.kind
        ),
    )
    return F.concat_ws(
        ",",
        F.transform(
            F.sort_array(keyed), lambda s: F.concat_ws(":", s.kind, s.start, s.end)
        ),
    )


def _fit_boosted_trees(
    examples: DataFrame, settings: BoostingSettings
) -> tuple[tuple[float, Split | float], ...]:
    nb_rows, nb_positives = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if nb_positives in (0, nb_rows):
        return ()
    features = array_to_vector(F.array(*(f"candidate.{name}" for name in FEATURES)))
    examples = repartition_and_sort(
        examples,
        CANDIDATES_PER_TASK.partitions(examples.sparkSession, nb_rows),
        "draw",
        "candidate",
    )
    classifier = GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        seed=settings.seed,
    )
    with cached(examples.select("label", features.alias("features"))) as train_df:
        model = classifier.fit(train_df)
    return tuple(zip(model.treeWeights, parse_trees(model, FEATURES)))


def _drop_nested_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        return make_struct(
            start=span.start,
            longer=-span.end,
            certain=~span.certain,
            surer=-span.score,
            span=span,
        )

    def filter_nested(ordered: Column) -> Column:
        return F.filter(
            with_covered_offset(ordered),
            lambda entry: entry.span.certain | (entry.span.end > entry.covered),
        ).span

    return bind_once(
        F.sort_array(F.transform(spans, with_sort_key)).span, filter_nested
    )
