"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
_BLANK = r"[ \t-\r]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often body uses it."""
    return F.transform(F.array(value), body)[0]


def text_words(text: Column) -> Column:
    """Array of the words of a text, a null text having none. Words are separated by
    space, tab, line feed, vertical tab, form feed and carriage return."""
    return let(F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS)),
               lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, _BLANK + "+")))


def total(values: Column) -> Column:
    """Sum of an array of whole numbers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def running(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """``step`` over the whole numbers before each element and, last, over all, from 0. It must be
    associative and keep x for (0, x), as sums and maxima of numbers from 0 do. An array of n is
    worked in about sqrt(n) blocks, since adding to an array copies it."""
    def fold(part: Column) -> Column:
        return F.aggregate(part, F.array(F.lit(0).cast("long")),
                           lambda a, x: F.concat(a, F.array(step(F.element_at(a, -1), x))))

    def join(parts: Column) -> Column:
        return let(fold(F.transform(parts, lambda part: F.element_at(part, -1))), lambda before: F.concat(
            F.flatten(F.transform(parts, lambda part, k: F.transform(
                F.slice(part, F.lit(1), F.size(part) - 1), lambda x: step(F.get(before, k), x)))),
            F.array(F.element_at(before, -1))))

    return let(values, lambda v: let(F.transform(blocks(v), fold), join))


def blocks(values: Column) -> Column:
    """An array cut into about as many parts as each of them has elements, the last ones shorter or empty."""
    return let(values, lambda v: let(F.greatest(F.ceil(F.sqrt(F.size(v))), F.lit(1)).cast("int"), lambda n: F.transform(
        F.sequence(F.lit(0), n - 1), lambda k: F.slice(v, k * n + 1, n))))


def running_totals(values: Column) -> Column:
    """Sums of the values before each element and, last, of all."""
    return running(values, lambda a, x: a + x)
