"""Property-class flags derived from a deal's object class."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from salespulse.rules import CLASS_VALUES


def class_tests(object_class: Column, nulls: str = "false") -> dict[str, Column]:
    """Flag name -> unnamed test column, in report order.

    Matching is exact in case and white space. Any other value gives five
    false flags. A NULL class gives five false flags when `nulls` is
    "false", and five NULL flags when it is "null".
    """
    if nulls not in ("false", "null"):
        raise ValueError(f"nulls must be 'false' or 'null', not {nulls!r}")
    tests = {}
    for name, values in CLASS_VALUES.items():
        test = object_class.isin(*values)
        tests[name] = F.coalesce(test, F.lit(False)) if nulls == "false" else test
    return tests


def class_flags(object_class: Column, nulls: str = "false") -> list[Column]:
    """The five class flags, in report order, as named columns."""
    return [test.alias(name) for name, test in class_tests(object_class, nulls).items()]


def any_flag(names=("country_house", "secondary_apartment", "commercial", "new_building", "other_income")) -> Column:
    """True when at least one of the named flag columns is true."""
    return reduce(or_, [F.col(n) for n in names])
