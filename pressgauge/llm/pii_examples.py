"""Synthetic sentences with labelled PII spans, for training the detector when no annotated data is available.

Format placeholders: ``#`` is a digit, ``§`` a digit from 2 to 9, ``¤`` an integer up to 255, ``¬`` a hex digit, ``~`` a
name, ``✓`` a valid Luhn check digit and ``✗`` an invalid one. All values are sampled deterministically by hashing;
none are based on real people.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressgauge.llm.columns import make_struct, with_expensive_column
from pressgauge.llm.pii_candidates import luhn_remainder

# Formats that count as PII unless the context indicates otherwise.
DISTINCTIVE_FORMATS = {
    "email": (
        "~.~@~.org",
        "~é.##@~#.~.com",
        "~ü@~.de",
        "~ [at] ~ [dot] com",
        "~(at)~.net",
        "~ at ~ dot org",
        "~ @ ~.fr",
    ),
    "ip": (
        "¤.¤.¤.¤",
        "¤[.]¤[.]¤[.]¤",
        "2¬¬¬:¬¬¬:¬¬¬¬:¬:¬¬¬¬:¬¬:¬¬¬¬:¬¬¬¬",
        "2001:db8::¬¬¬",
        "fe80::¬¬¬¬:¬¬¬:¬¬¬¬",
    ),
    "card": (
        "§##############✓",
        "4### #### #### ###✓",
        "5###-####-####-###✓",
        "37############✓",
        "34## ###### ####✓",
    ),
    "phone": (
        "+1 (§##) §##-####",
        "(§##) §##-####",
        "§##-§##-####",
        "§##.§##.####",
        "1-800-§##-####",
        "0§ ## ## ## ##",
        "0§# #### ####",
        "(0§#) #### ####",
        "01## ### ####",
        "0§### ######",
        "0§## ### ###",
        "0§-####-####",
        "+§# ### ######",
    ),
}

# Formats that count as PII only when preceded by a positive cue.
AMBIGUOUS_FORMATS = {
    "card": ("###############✗", "#### #### #### ###✗", "####-####-####-###✗"),
    "phone": (
        "§#########",
        "§##-####",
        "§## ####",
        "§## §## ####",
        "§### ####",
        "§## ### ###",
        "§## ## ## ##",
        "§# ## ## ##",
        "0§# ######",
        "0§##/######",
        "0§########",
        "0§#########",
        "§#### #####",
    ),
}

# Dates, times, amounts, versions, hashes, file names and lists that the candidate generators also match.
HARD_NEGATIVE_FORMATS = (
    "20##-0§-1#",
    "1#.0§.20##",
    "0§/1#/19##",
    "20##-0§-2# 1#:3#:4#",
    "1#:2#:5#",
    "19##-20##",
    "(19##-20##)",
    "§.###.###",
    "§#.######",
    "###.## ###.##",
    "978-#-##-######-#",
    "17###########",
    "§ ## ### # ## ###",
    "v§.#.#.¤",
    "1.3.6.1.#.#.¤",
    "§.#.3##.9##",
    "¬¬:¬¬:¬¬:¬¬:¬¬:¬¬",
    "a¬#########f¬¬",
    "#######c¬¬¬",
    "¬e#############✓d",
    "~@2x.png",
    "~@§.#.#",
    "§ @ §.##",
    "~::add",
    "§### §### §###",
    "§#0-§#0-1#00",
    "§00-§00-§##0",
    "§#0 §00 1#00",
    "§#0-1#00",
    "§ ### 000",
    "§## 000 000",
)

POSITIVE_PREFIXES = {
    "email": ("Email: ", "write to ", "Kontakt: ", "mi correo es "),
    "ip": ("IP ", "login from ", "host=", "adresse du client : "),
    "card": ("card number ", "Visa: ", "my credit card is ", "carte no ", "Tarjeta "),
    "phone": (
        "Tel. ",
        "call me on ",
        "Phone: ",
        "Telefon ",
        "appelez le ",
        "fax ",
        "reach us at ",
    ),
}
NEUTRAL_PREFIXES = ("", "and then ", "Das war es.\n", "see (", "voir | ", "todo bien, ")
NEGATIVE_PREFIXES = (
    "order ",
    "Invoice no. ",
    "version ",
    "tracking: ",
    "ISBN ",
    "Rechnung ",
    "id=",
)
SUFFIXES = ("", ".", " and so on", ", oder", ")", "\nEnsuite", "!!", " 120.75 more")
UNIT_SUFFIXES = (" EUR", " km", " bytes", " views")


def generate_synthetic_examples(
    spark: SparkSession, num_rows: int = 16_000, seed: int = 42
) -> DataFrame:
    """Generate ``text`` with ground-truth ``spans`` (kind, start, end): one per positive example, none per negative."""
    templates = F.from_json(
        F.lit(json.dumps(_build_example_templates())),
        "array<struct<kind: string, format: string, leads: array<string>, tails: array<string>>>",
    )

    def random_int(upper_bound: Column | int, *salt: Column | str) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(seed), "id", *map(F.lit, salt)), F.lit(upper_bound)
        ).cast("int")

    def random_choice(choices: Column, *salt: Column | str) -> Column:
        return choices[random_int(F.size(choices), *salt)]

    def fill_placeholder(symbol: Column, index: Column) -> Column:
        number = F.when(symbol == "#", random_int(10, index)).when(
            symbol == "§", 2 + random_int(8, index)
        )
        name = F.when(
            symbol == "~",
            random_choice(
                F.lit("ana bo example invalid kim lorem post sample test".split()),
                index,
            ),
        )
        hex_digit = F.when(symbol == "¬", F.lower(F.hex(random_int(16, index))))
        return F.coalesce(
            number.when(symbol == "¤", random_int(256, index)).cast("string"),
            hex_digit,
            name,
            symbol,
        )

    df = with_expensive_column(
        spark.range(num_rows), "situation", random_choice(templates, "situation")
    ).select("id", "situation.*")
    df = with_expensive_column(
        df,
        "draft",
        F.concat_ws("", F.transform(F.split("format", ""), fill_placeholder)),
    )
    remainder = luhn_remainder(F.translate("draft", "✓✗", "00"))
    check_digit = (
        10
        - remainder
        + F.when(F.col("draft").contains("✗"), 1 + random_int(9, "error")).otherwise(0)
    ) % 10
    df = with_expensive_column(
        df,
        "value",
        F.regexp_replace("draft", F.lit("[✓✗]"), check_digit.cast("string")),
    )
    prefix = random_choice(F.col("leads"), "lead")
    suffix = random_choice(F.col("tails"), "tail")
    span = make_struct(
        kind=F.col("kind"),
        start=F.length(prefix),
        end=F.length(prefix) + F.length("value"),
    )
    spans = F.filter(F.array(span), lambda candidate: candidate.kind.isNotNull())
    return df.select(
        F.concat(prefix, "value", suffix).alias("text"), spans.alias("spans")
    )


def _build_example_templates() -> list[dict]:
    """Pair each format with each type of context, labelled with its PII kind in that context (None if not PII)."""
    templates = []
    for formats_by_kind, is_distinctive in (
        (DISTINCTIVE_FORMATS, True),
        (AMBIGUOUS_FORMATS, False),
    ):
        for kind, formats in formats_by_kind.items():
            for fmt in formats:
                templates.append((kind, fmt, POSITIVE_PREFIXES[kind], SUFFIXES))
                templates.append(
                    (
                        kind if kind == "email" else None,
                        fmt,
                        NEGATIVE_PREFIXES,
                        SUFFIXES,
                    )
                )
                suffixes = SUFFIXES if is_distinctive else SUFFIXES + UNIT_SUFFIXES
                templates.append(
                    (kind if is_distinctive else None, fmt, NEUTRAL_PREFIXES, suffixes)
                )
    hard_negative_prefixes = (
        NEUTRAL_PREFIXES * 4
        + NEGATIVE_PREFIXES
        + ("call on ", "server time ", "card expires ")
    )
    templates += [
        (None, fmt, hard_negative_prefixes, SUFFIXES + UNIT_SUFFIXES)
        for fmt in HARD_NEGATIVE_FORMATS
    ]
    return [
        dict(zip(("kind", "format", "leads", "tails"), template))
        for template in templates
    ]
