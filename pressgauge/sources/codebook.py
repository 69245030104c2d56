"""Built-in and table-backed lookups for labelling event codes and actor types and classifying news outlets."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from pressgauge.sources import schemas

# Lookups up to this size are inlined as literals in the query plan to avoid a join. Larger ones remain DataFrames.
MAX_LITERAL_ENTRIES = 200

# A code-to-label lookup: either a mapping or a two-column (code, label) DataFrame.
LabelLookup = Mapping[str, str] | DataFrame

# CAMEO root code -> (Gold label, dashboard label).
ROOT_CODES = {
    "01": ("Déclarations verbales", "Déclaration publique"),
    "02": ("Appels à l'action", "Appel"),
    "03": ("Coopération", "Intention de coopérer"),
    "04": ("Consultation", "Consultation"),
    "05": ("Engagement diplomatique", "Engagement diplomatique"),
    "06": ("Coopération matérielle", "Coopération matérielle"),
    "07": ("Aide humanitaire", "Aide"),
    "08": ("Coopération judiciaire", "Concession"),
    "09": ("Investigations", "Investigation"),
    "10": ("Demandes", "Demande"),
    "11": ("Désapprobation", "Désapprobation"),
    "12": ("Rejet", "Rejet"),
    "13": ("Menaces", "Menace"),
    "14": ("Protestations", "Protestation"),
    "15": ("Coercition", "Force militaire"),
    "16": ("Agression", "Réduction des relations"),
    "17": ("Violence", "Coercition"),
    "18": ("Assaut", "Assaut"),
    "19": ("Combats", "Combat"),
    "20": ("Violence de masse", "Force non conventionnelle"),
}

# CAMEO actor type -> label.
ACTOR_TYPES = {
    "AGR": "Agriculture",
    "BUS": "Business",
    "CRM": "Criminel",
    "CVL": "Société civile",
    "EDU": "Éducation",
    "ELI": "Élite",
    "ENV": "Environnement",
    "GOV": "Gouvernement",
    "HLH": "Santé",
    "HRI": "Droits humains",
    "IGO": "Org. intergouvernementale",
    "JUD": "Judiciaire",
    "LAB": "Travail",
    "LEG": "Législatif",
    "MED": "Médias",
    "MIL": "Militaire",
    "MNC": "Multinationale",
    "NGO": "ONG",
    "OPP": "Opposition",
    "PTY": "Parti politique",
    "REB": "Rebelle",
    "REF": "Réfugié",
    "REL": "Religion",
    "SPY": "Renseignement",
    "UAF": "Forces armées",
}

# Lowercase URL substrings, by rule set and media group. ``origin`` identifies the home country's
# outlets, ``language`` is the rule set used for Gold, and ``language_first`` is an alternative that does
# not classify generic top-level domains as English.
SOURCE_MARKERS = {
    "origin": {
        "Nationale": (
            ".bj",
            "24haubenin",
            "beninintelligent",
            "beninwebtv",
            "fraternitebj",
            "gouv.bj",
            "lanation",
            "matinlibre",
            "ortb",
            "presidence.bj",
        ),
    },
    "language": {
        "francophone": (
            ".fr",
            ".bj",
            ".tg",
            ".sn",
            ".ci",
            ".ml",
            ".bf",
            ".ne",
            "rfi.fr",
            "lemonde.fr",
            "jeuneafrique.com",
            "24haubenin.com",
            "beninwebtv.com",
            "fraternite.bj",
        ),
        "anglophone": (
            ".com",
            ".org",
            ".net",
            ".uk",
            ".us",
            ".au",
            "bbc.com",
            "reuters.com",
            "apnews.com",
            "aljazeera.com",
        ),
    },
    "language_first": {
        "francophone": (
            ".fr",
            ".bj",
            ".tg",
            ".sn",
            ".ci",
            ".ml",
            ".bf",
            ".ne",
            ".cd",
            ".cm",
            "rfi.fr",
            "lemonde.fr",
            "jeuneafrique.com",
            "africanews.com",
            "24haubenin.com",
            "beninwebtv.com",
            "fraternite.bj",
            "lanationbenin.com",
        ),
        "anglophone": (
            ".uk",
            ".us",
            ".au",
            ".ca",
            ".nz",
            ".in",
            ".gh",
            ".ng",
            ".za",
            "bbc.com",
            "reuters.com",
            "apnews.com",
            "aljazeera.com",
            "theguardian.com",
            "voanews.com",
            "bloomberg.com",
        ),
    },
}


class Codebook:
    """Built-in lookups, with French labels and Benin as the home country for classifying outlets."""

    gold_labels: LabelLookup = {code: gold for code, (gold, _) in ROOT_CODES.items()}
    serving_labels: LabelLookup = {
        code: serving for code, (_, serving) in ROOT_CODES.items()
    }
    actor_types: LabelLookup = ACTOR_TYPES
    source_markers: Mapping[str, Mapping[str, Sequence[str]]] = SOURCE_MARKERS

    # A (rule set, media group, marker) DataFrame that replaces the mapping when there are too many markers to inline.
    marker_table: DataFrame | None = None

    def markers(self, rule_set: str) -> Mapping[str, Sequence[str]]:
        """Return a rule set's URL markers, keyed by media group."""
        return self.source_markers.get(rule_set, {})

    def national_markers(self) -> list[str]:
        """Return the URL markers for the home country's outlets."""
        return [marker for group in self.markers("origin").values() for marker in group]


class StoredCodebook(Codebook):
    """Lookups backed by the Parquet tables ``root_codes``, ``actor_types`` and ``source_markers`` in ``folder``.

    Tables are loaded lazily, and each lookup collects at most ``MAX_LITERAL_ENTRIES + 1`` rows to the driver.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    @cached_property
    def gold_labels(self) -> LabelLookup:
        return _to_label_lookup(
            self._table("root_codes", schemas.ROOT_CODES).select(
                "root_code", "gold_label"
            )
        )

    @cached_property
    def serving_labels(self) -> LabelLookup:
        return _to_label_lookup(
            self._table("root_codes", schemas.ROOT_CODES).select(
                "root_code", "serving_label"
            )
        )

    @cached_property
    def actor_types(self) -> LabelLookup:
        return _to_label_lookup(self._table("actor_types", schemas.ACTOR_TYPES))

    @cached_property
    def source_markers(self) -> dict[str, dict[str, list[str]]]:
        if self.marker_table is not None:
            raise ValueError(
                "these markers are too many for a mapping: use marker_table"
            )
        markers = {}
        for rule_set, media_group, marker in self._first_markers:
            markers.setdefault(rule_set, {}).setdefault(media_group, []).append(marker)
        return markers

    @cached_property
    def marker_table(self) -> DataFrame | None:
        is_large = len(self._first_markers) > MAX_LITERAL_ENTRIES
        return (
            self._table("source_markers", schemas.SOURCE_MARKERS) if is_large else None
        )

    @cached_property
    def _first_markers(self) -> list[Row]:
        return _validate_entries(
            self._table("source_markers", schemas.SOURCE_MARKERS).take(
                MAX_LITERAL_ENTRIES + 1
            )
        )

    def _table(self, name: str, schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(f"{self._folder}/{name}.parquet")


def _to_label_lookup(lookup_df: DataFrame) -> LabelLookup:
    entries = _validate_entries(lookup_df.take(MAX_LITERAL_ENTRIES + 1))
    return dict(entries) if len(entries) <= MAX_LITERAL_ENTRIES else lookup_df


def _validate_entries(entries: list[Row]) -> list[Row]:
    for entry in entries:
        if None in entry.asDict().values():
            raise ValueError(f"a dictionary entry lacks a value: {entry.asDict()}")
    return sorted(entries)


DEFAULT_CODEBOOK = Codebook()
