"""Matching the seller names of two tables of one page."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = 3  # letters of the parts by which names are looked up

MATCHES = T.ArrayType(T.StructType([T.StructField("exact", T.IntegerType()), T.StructField("partial", T.IntegerType())]))
_ARROW_MATCHES = pa.list_(pa.struct([("exact", pa.int32()), ("partial", pa.int32())]))


def _parts(name: str, shortest: int = 1) -> set[str]:
    """All stretches of up to ``PART`` letters."""
    lengths = range(min(shortest, len(name)), min(PART, len(name)) + 1)
    return {name[i:i + length] for length in lengths for i in range(len(name) - length + 1)}


def first_overlaps(wanted: Iterable[str], names: list[str]) -> dict[str, int]:
    """For each wanted name, the place of the first of ``names`` that contains it or lies in it.

    A name can only contain another one if it has all its parts.  So each name is looked
    up by its rarest part, and only names that share it are compared.  The work thus grows
    with the names, not with the pairs of names.  Names must be distinct and not empty;
    wanted names without such a name are left out.
    """
    holders: dict[str, list[int]] = defaultdict(list)
    for place, name in enumerate(names):
        for part in _parts(name):
            holders[part].append(place)

    def rarest(name: str) -> str:
        return min(_parts(name, PART), key=lambda part: len(holders.get(part, ())))

    by_rarest: dict[str, list[int]] = defaultdict(list)
    for place, name in enumerate(names):
        by_rarest[rarest(name)].append(place)

    found = {}
    for name in wanted:
        first = next((place for place in holders.get(rarest(name), ()) if name in names[place]), len(names))
        for part in _parts(name):
            inside = (place for place in by_rarest.get(part, ()) if place >= first or names[place] in name)
            first = min(first, next(inside, first))
        if first < len(names):
            found[name] = first
    return found


def match_names(wanted: list[str], names: list[str]) -> list[dict[str, int | None]]:
    """For each wanted name, the place in ``names`` of its exact match, else of its partial match.

    The last of several equal names counts.  A partial match contains the wanted name or lies
    in it; the name that appears first is taken.
    """
    last = {name: place for place, name in enumerate(names)}
    distinct = list(last)
    overlaps = first_overlaps({name for name in wanted if name not in last}, distinct) if last else {}
    return [
        {"exact": last.get(name), "partial": last[distinct[overlaps[name]]] if name in overlaps else None}
        for name in wanted
    ]


@F.arrow_udf(MATCHES)
def matched_places(wanted: pa.Array, names: pa.Array) -> pa.Array:
    """``match_names`` for the two name lists of each page."""
    pages = zip(wanted.to_pylist(), names.to_pylist())
    return pa.array([match_names(page or [], others or []) for page, others in pages], _ARROW_MATCHES)
