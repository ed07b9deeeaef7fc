"""Where regular expressions match in a text, and steps over such matches, as column expressions.

A text may hold very many matches, so nothing here appends to an array match by match: that
would copy it each time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Distances between combined elements: enough for the longest array that Spark holds.
_DISTANCES = f"array({', '.join(str(1 << power) for power in range(31))})"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it.

    ``combine(earlier, later)`` must be associative and give the elements' own type. Each pass
    combines over twice the distance, so n elements take log n passes.
    """

    def double(done: Column, distance: Column) -> Column:
        further = F.transform(done, lambda value, i: F.when(i >= distance, combine(F.get(done, i - distance), value)).otherwise(value))
        return F.when(distance < F.size(done), further).otherwise(done)

    return F.reduce(F.expr(_DISTANCES), values, double)


def groups(values: Column, begins: Callable[[Column, Column], Column]) -> Column:
    """``values`` cut into arrays, before each element for which ``begins(previous, element)`` holds."""

    def cut(values: Column) -> Column:
        places = F.transform(values, lambda value, i: F.when((i == 0) | begins(F.get(values, i - 1), value), i))
        until = lambda firsts, k: F.coalesce(F.get(firsts, k + 1), F.size(values))
        return let(F.array_compact(places), lambda firsts: F.transform(firsts, lambda first, k: F.slice(values, first + 1, until(firsts, k) - first)))

    return let(values, cut)


def match_spans(text: Column, pattern: Column, group: int = 0) -> Column:
    """Every leftmost non-overlapping match of ``pattern``, in order.

    Each is a struct of ``start`` and ``end`` (code points from 0, end exclusive) and
    ``value``, the text of ``group``. A pattern must not match the empty string.
    """
    # What splitting leaves between the matches tells where each begins.
    gaps = F.split(text, pattern, -1)
    columns = [gaps.alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match")]
    if group:
        columns.append(F.regexp_extract_all(text, pattern, F.lit(group)).alias("value"))
    # The last gap has no match after it.
    whole = F.filter(F.arrays_zip(*columns), lambda part: part["match"].isNotNull())
    span = lambda end, length, value: F.struct(end.alias("end"), length.alias("length"), value.alias("value"))
    sized = F.transform(whole, lambda part: span(F.length(part["gap"]) + F.length(part["match"]), F.length(part["match"]), part["value" if group else "match"]))
    placed = running(sized, lambda earlier, later: span(earlier["end"] + later["end"], later["length"], later["value"]))
    return F.transform(placed, lambda s: F.struct((s["end"] - s["length"]).alias("start"), s["end"].alias("end"), s["value"].alias("value")))
