"""Text helpers: state codes, slugs, URL parts and suffix matching.

All are built-in Column expressions, so they stay inside whole-stage codegen.
URL helpers follow plain text rules rather than URL parsing: a host keeps its
port, a path keeps its fragment, and a parameter name also matches as a
suffix of a longer name ('id=' matches 'uid=').
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def state_code(location: Column | str) -> Column:
    """'Austin, TX' -> 'TX': the text between the first and second comma.

    NULL for a NULL location or one without a comma.
    """
    return F.trim(F.get(F.split(_col(location), ",", -1), 1))


def nullify_empty(c: Column | str) -> Column:
    """'' -> NULL; white space and all other text stay as they are."""
    return F.nullif(_col(c), F.lit(""))


def slugify(c: Column | str) -> Column:
    """Identifier-safe slug: lower case, runs of spaces or dashes -> '_',
    other characters outside a-z, 0-9 and '_' dropped, and a leading digit
    prefixed with '_'."""
    s = F.regexp_replace(F.regexp_replace(F.lower(_col(c)), r"[ \-]+", "_"), r"[^a-z0-9_]", "")
    return F.when(s.rlike(r"^[0-9]"), F.concat(F.lit("_"), s)).otherwise(s)


# Scheme prefixes a host is stripped of, in the order they are removed.
HOST_SCHEMES = ("android-app://", "http://", "https://")
# Scheme prefixes a path is stripped of.
PATH_SCHEMES = ("http://", "https://")


def _strip(c: Column, prefixes: tuple[str, ...]) -> Column:
    for p in prefixes:
        c = F.replace(c, F.lit(p), F.lit(""))
    return c


def url_host(url: Column | str) -> Column:
    """Host of a URL by text rules: schemes removed, cut at '/' then '?'."""
    stripped = _strip(_col(url), HOST_SCHEMES)
    return F.split_part(F.split_part(stripped, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(url: Column | str) -> Column:
    """Text after the first '/' and before '?', without the leading slash.

    Without a '/', the path is '' when a '?' is present and the whole text
    otherwise.
    """
    s = _strip(_col(url), PATH_SCHEMES)
    return (F.when(s.contains("/"), F.regexp_extract(s, r"^[^/]*/([^?]*)", 1))
            .when(s.contains("?"), "").otherwise(s))


def url_parameter(url: Column | str, name: str) -> Column:
    """Value of query parameter ``name``: the text after the first
    '<name>=' up to the next '<name>=' or '&'; NULL when absent or empty."""
    between = F.split_part(_col(url), F.lit(f"{name}="), F.lit(2))
    return F.nullif(F.split_part(between, F.lit("&"), F.lit(1)), F.lit(""))


def ends_with_word(c: Column | str, word: str) -> Column:
    """True when the text, unchanged, ends in ``word`` in any case.

    The end is the true end of the text: a trailing space or newline fails.
    """
    return F.lower(_col(c)).endswith(F.lit(word.lower()))
