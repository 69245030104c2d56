"""News outlet attributes derived from an article's URL."""

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from pressgauge.functions.values import ColumnOrName

NATIONAL = "Nationale"
INTERNATIONAL = "Internationale"

# Language groups in match priority order, and the fallback for outlets that match no marker.
LANGUAGES = ("francophone", "anglophone")
OTHER_LANGUAGE = "autre"

# Captures the URL authority. ``parse_url`` is unsuitable because it rejects URLs with a space
# in the path and drops the port.
AUTHORITY_PATTERN = r"\A(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//([^/?#]*)"

# Maximum number of markers inlined in generated code. Longer lists use a loop to limit the code size.
MAX_UNROLLED_MARKERS = 100


def source_domain(url: ColumnOrName, missing: str = "") -> Column:
    """Extract the URL authority as written, with every ``www.`` removed. Return ``missing`` if it is empty or null."""
    domain = F.replace(F.regexp_extract(url, AUTHORITY_PATTERN, 1), F.lit("www."))
    return F.coalesce(
        F.when(domain != "", domain) if missing else domain, F.lit(missing)
    )


def language_group(
    domain: ColumnOrName, markers: Mapping[str, Sequence[str]]
) -> Column:
    """Classify a domain by its markers, checking ``francophone`` then ``anglophone`` and defaulting to ``autre``."""
    matches = (
        F.when(_contains_any(F.lower(domain), markers.get(group, ())), group)
        for group in LANGUAGES
    )
    return F.coalesce(*matches, F.lit(OTHER_LANGUAGE))


def source_type(url: ColumnOrName, national_markers: Iterable[str]) -> Column:
    """Classify a source as national if its URL, including the path, contains a marker; otherwise international."""
    return F.when(_contains_any(F.lower(url), national_markers), NATIONAL).otherwise(
        INTERNATIONAL
    )


def _contains_any(text: Column, markers: Iterable[str]) -> Column:
    """Check whether ``text`` contains any marker. Separate literal substring checks are faster than a regex."""
    markers = list(markers)
    if len(markers) > MAX_UNROLLED_MARKERS:
        marker_array = F.from_json(F.lit(json.dumps(markers)), "array<string>")
        return F.exists(
            F.array(text),
            lambda value: F.exists(marker_array, lambda marker: value.contains(marker)),
        )
    return reduce(
        operator.or_, (text.contains(marker) for marker in markers), F.lit(False)
    )
