"""Detect PII spans: high-confidence matches, and high-recall candidates with their features.

Patterns use possessive quantifiers and only match from the start of a character run, so no input can cause regex
recursion or repeated scans of the same substring.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from pressgauge.llm.columns import count_characters, bind_once, make_struct, total
from pressgauge.llm.spans import find_matches

PII_KINDS = ("email", "ip", "card", "phone")


class CandidateGenerator(NamedTuple):
    """A PII regex with a prefilter: every ``pattern`` match contains a ``trigger`` match, so other texts are skipped."""

    kind: str
    trigger: str
    pattern: str


DIGIT = "[0-9]"
AT_SIGN = "@"
COLONS = ":[0-9A-Fa-f]{0,4}:"
OBFUSCATION_PATTERN = r"[\[(](?i:at)[\])]| @ | (?i:dot) "

LOCAL_PART_PATTERN = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++"
DOMAIN_LABEL_PATTERN = r"[\p{L}\p{N}-]++"
BRACKETED_DOT_PATTERN = r" ?[\[(](?i:dot)[\])] ?"

STRICT_GENERATORS = (
    CandidateGenerator(
        "email",
        AT_SIGN,
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator("ip", DIGIT, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    CandidateGenerator("card", DIGIT, r"[0-9](?:[ -]?[0-9])++"),
    CandidateGenerator("phone", DIGIT, r"\+[0-9][ ().0-9-]+[0-9]"),
)

HIGH_RECALL_GENERATORS = (
    CandidateGenerator(
        "email",
        AT_SIGN,
        rf"{LOCAL_PART_PATTERN}@{DOMAIN_LABEL_PATTERN}(?:\.{DOMAIN_LABEL_PATTERN})++",
    ),
    CandidateGenerator(
        "email",
        OBFUSCATION_PATTERN,
        rf"{LOCAL_PART_PATTERN}(?: ?[\[(](?i:at)[\])] ?| @ | (?i:at) (?={DOMAIN_LABEL_PATTERN} (?i:dot) ))"
        rf"{DOMAIN_LABEL_PATTERN}(?:(?:\.|{BRACKETED_DOT_PATTERN}| (?i:dot) ){DOMAIN_LABEL_PATTERN})++",
    ),
    CandidateGenerator(
        "ip", DIGIT, r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"
    ),
    CandidateGenerator(
        "ip", COLONS, r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}"
    ),
    CandidateGenerator("card", DIGIT, r"(?<![0-9])[0-9]{13,19}(?![0-9])"),
    CandidateGenerator(
        "card",
        DIGIT,
        r"(?<![0-9])[0-9]{4}([ .-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        DIGIT,
        r"(?<!\d)(?:\+?1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    ),
    CandidateGenerator(
        "phone",
        DIGIT,
        r"(?<![0-9])(?:\+|\((?=[0-9]{1,5}\)))?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])",
    ),
)

# English, French, German and Spanish context keywords that indicate each PII kind, or a non-PII number.
POSITIVE_CUES = {
    "email": "e-?mail|mail|contact|write|courriel|correo|kontakt",
    "ip": "ip|ipv4|ipv6|host|server|serveur|servidor|client|address|adresse|login",
    "card": "card|visa|mastercard|amex|credit|debit|carte|karte|kreditkarte|tarjeta",
    "phone": (
        "phones?|phoned|telephone|tel|call|calls|called|calling|ring|dial|text|sms|whatsapp|reach|reached|contact|"
        "mobile|cell|landline|hotline|helpline|fax|(?:my|his|her|our|their|your|new|home|work|office) number|"
        "téléphone|tél|portable|appelez|joindre|joignable|telefon|telefonnummer|rufnummer|handy|erreichen|erreichbar|"
        "teléfono|móvil|celular|llame|llama|llámame"
    ),
}
NEGATIVE_CUES = (
    "order|invoice|tracking|serial|isbn|issn|doi|sku|ref|reference|id|ticket|case|patent|part|model|item|code|version|"
    "release|build|section|pages?|timestamp|total|scores?|sizes?|range|commande|facture|bestellung|rechnung|pedido|"
    "factura"
)

# Text allowed between a cue and its number: a few words, followed by any earlier numbers in the same list.
CUE_GAP_PATTERN = r"[^\p{N}\n]{0,32}(?:[0-9][0-9 ()./-]{5,22}(?:[,;/] | (?:or|and|ou|et|oder|und|o|y) )[+(]?)*"
UNITS_PATTERN = r"\A ?(?:[%€$£]|(?i:eur|usd|km|kg|ms|bytes|views))(?![\p{L}%$])"
DATE = r"(?:19|20)[0-9]{2}([./-])[01][0-9]\1[0-3][0-9]|\b[0-3]?[0-9]([./-])[0-3]?[0-9]\2(?:19|20)[0-9]{2}\b"

# The North American Numbering Plan, and the national format of most other countries (trunk prefix 0, then digit groups).
NORTH_AMERICAN_PHONE_PATTERN = (
    r"\A(?:\+?1[ .-])?\(?[2-9]\d\d(?:\) ?|[.-])[2-9]\d\d[ .-]\d{4}\z"
)
TRUNK_PHONE_PATTERN = r"\A\(?0[1-9]\d{0,3}\)?(?:[ .-]\d{2,8}){1,4}\z"

FEATURES = (
    "kind_number",
    "n_chars",
    "n_digits",
    "n_letters",
    "n_groups",
    "first_group",
    "last_group",
    "longest_group",
    "round_share",
    "n_separators",
    "first_digit",
    "has_plus",
    "has_bracket",
    "well_formed",
    "has_date",
    "glued",
    "has_cue",
    "has_counter_cue",
    "has_unit",
)


def find_strict_spans(text: Column) -> Column:
    """Return (kind, start, end) for well-formed emails, IPv4 addresses, Luhn-valid cards and international phones."""

    def is_valid(match: Column) -> Column:
        num_digits = count_characters(match.value, "0-9")
        is_card = F.when(num_digits.between(16, 19), luhn_remainder(match.value) == 0)
        is_phone = num_digits.between(8, 15)
        return _select_by_kind(
            match.kind,
            email=F.lit(True),
            ip=_is_ipv4(match.value),
            card=is_card,
            phone=is_phone,
        )

    return F.transform(
        F.filter(_find_generator_matches(text, STRICT_GENERATORS), is_valid),
        lambda match: make_struct(**_span_fields(match)),
    )


def find_candidate_spans(text: Column) -> Column:
    """Return (kind, start, end) and ``FEATURES`` for every high-recall candidate span. Spans may overlap."""

    def featurize(match: Column) -> Column:
        group_lengths = F.transform(
            F.regexp_extract_all(match.value, F.lit("[0-9]++"), 0),
            lambda group: F.length(group),
        )
        return bind_once(
            group_lengths,
            lambda lengths: make_struct(
                **_span_fields(match), **_extract_features(match, lengths)
            ),
        )

    return F.transform(_find_generator_matches(text, HIGH_RECALL_GENERATORS), featurize)


def luhn_remainder(number: Column) -> Column:
    """Return the Luhn sum of the digits modulo 10, which is 0 for a valid card number."""

    def weight_digit(char: Column, index: Column) -> Column:
        digit = F.ascii(char) - ord("0")
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return (
        total(
            F.transform(
                F.reverse(F.regexp_extract_all(number, F.lit(DIGIT), 0)), weight_digit
            )
        )
        % 10
    )


def kind_index(kind: Column) -> Column:
    """Return the 1-based index of ``kind`` in ``PII_KINDS``."""
    return F.array_position(F.lit(list(PII_KINDS)), kind)


def _find_generator_matches(
    text: Column, generators: tuple[CandidateGenerator, ...]
) -> Column:
    """Return the matches from all generators, tagged with their PII kind. Each trigger is evaluated once."""

    def find_tagged_matches(generator: CandidateGenerator) -> Column:
        fields = ("start", "end", "value", "before", "after")
        return F.transform(
            find_matches(text, generator.pattern),
            lambda match: make_struct(
                kind=F.lit(generator.kind), **{name: match[name] for name in fields}
            ),
        )

    def find_matches_for_trigger(trigger: str) -> Column:
        matches = F.concat(
            *(
                find_tagged_matches(generator)
                for generator in generators
                if generator.trigger == trigger
            )
        )
        return F.when(text.rlike(trigger), matches).otherwise(F.array())

    return F.concat(
        *map(
            find_matches_for_trigger,
            dict.fromkeys(generator.trigger for generator in generators),
        )
    )


def _span_fields(match: Column) -> dict[str, Column]:
    return {name: match[name] for name in ("kind", "start", "end")}


def _select_by_kind(
    kind: Column, email: Column, ip: Column, card: Column, phone: Column
) -> Column:
    return (
        F.when(kind == "email", email)
        .when(kind == "ip", ip)
        .when(kind == "card", card)
        .otherwise(phone)
    )


def _is_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\[?\.\]?"), lambda octet: octet.try_cast("double") <= 255
    )


def _extract_features(match: Column, group_lengths: Column) -> dict[str, Column]:
    value = match.value
    before = match.before
    after = match.after

    def is_preceded_by(cues: str, gap_pattern: str) -> Column:
        return before.rlike(rf"(?iu)(?<!\p{{L}})(?:{cues})(?!\p{{L}}){gap_pattern}\z")

    well_formed = _select_by_kind(
        match.kind,
        email=value.rlike(r"\P{L}(?!(?i:png|jpe?g|gif|svg|webp|css|js)\z)\p{L}{2,}\z"),
        ip=_is_ipv4(value)
        | value.rlike(r"\A(?:[^:]+:){7}[^:]+\z|\A[0-9A-Fa-f]{4}(?::[^:]+)*::[^:]"),
        card=luhn_remainder(value) == 0,
        phone=value.rlike(NORTH_AMERICAN_PHONE_PATTERN)
        | (value.rlike(TRUNK_PHONE_PATTERN) & total(group_lengths).between(10, 11)),
    )
    features = {
        "kind_number": kind_index(match.kind),
        "n_chars": F.length(value),
        "n_digits": total(group_lengths),
        "n_letters": count_characters(value, r"\p{L}"),
        "n_groups": F.size(group_lengths),
        "first_group": F.get(group_lengths, 0),
        "last_group": F.try_element_at(group_lengths, F.lit(-1)),
        "longest_group": F.array_max(group_lengths),
        "round_share": F.try_divide(
            F.regexp_count(value, F.lit("0(?![0-9])")), F.size(group_lengths)
        ),
        "n_separators": F.size(
            F.array_distinct(F.regexp_extract_all(value, F.lit(r"[^\p{L}\p{N}]"), 0))
        ),
        "first_digit": F.regexp_extract(value, DIGIT, 0).try_cast("int"),
        "has_plus": value.startswith("+"),
        "has_bracket": value.rlike(r"[\[(]"),
        "well_formed": well_formed,
        "has_date": value.rlike(DATE),
        "glued": before.rlike(r"(?:[\p{L}\p{N}_]|[0-9][.,:/-])\z")
        | after.rlike(r"\A(?:[\p{L}\p{N}_]|[.,/-][0-9])"),
        "has_cue": _select_by_kind(
            match.kind,
            **{
                kind: is_preceded_by(cues, CUE_GAP_PATTERN)
                for kind, cues in POSITIVE_CUES.items()
            },
        ),
        "has_counter_cue": is_preceded_by(NEGATIVE_CUES, r"\P{N}{0,12}"),
        "has_unit": after.rlike(UNITS_PATTERN),
    }
    return {
        name: F.coalesce(features[name].cast("double"), F.lit(0.0)) for name in FEATURES
    }
