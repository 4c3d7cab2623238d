"""Surrogate keys, great-circle distance and change labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: Column | str) -> Column:
    """Hex MD5 of the values in order, as text.

    The values are encoded as a JSON array of their text, so NULL differs
    from '' and no separator inside a value can make two tuples collide.
    """
    return F.md5(F.to_json(F.array(*[_col(c).cast("string") for c in cols])))


EARTH_RADIUS = {"mi": 3958.8, "km": 6371.0}  # mean Earth radius per unit


def haversine_distance(lat1: Column | str, lon1: Column | str, lat2: Column | str,
                       lon2: Column | str, unit: str = "mi") -> Column:
    """Great-circle distance between two points in miles ('mi') or km ('km')."""
    if unit not in EARTH_RADIUS:
        raise ValueError(f"unit must be one of {sorted(EARTH_RADIUS)}")
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS[unit]) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def change_label(change: Column | str, scale: float = 1.0) -> Column:
    """'↑ 0.25%' / '↓ 1.00%' for a rise or fall, '-' for none or NULL.

    ``scale`` multiplies the fraction before printing; 1 prints it as is,
    100 prints percent points.
    """
    c = _col(change)
    text = F.format_string("%.2f", F.abs(c) * F.lit(float(scale)))
    return (F.when(c > 0, F.concat(F.lit("↑ "), text, F.lit("%")))
            .when(c < 0, F.concat(F.lit("↓ "), text, F.lit("%")))
            .otherwise(F.lit("-")))


def change_color(change: Column | str) -> Column:
    """'green' for a rise, 'red' for a fall, 'white' otherwise."""
    c = _col(change)
    return F.when(c > 0, "green").when(c < 0, "red").otherwise("white")
