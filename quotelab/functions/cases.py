"""CASE WHEN expressions built from lists of rules."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import when


def case_when(cases: Iterable[tuple[Column, Column | str]]) -> Column:
    """Return the value of the first ``(condition, value)`` pair whose condition is true, or null if none is."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first))
