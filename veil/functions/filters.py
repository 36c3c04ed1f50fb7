"""Filters that a report's author composes: conditions on plain and list columns, joined by AND and OR.

A condition names a column, an operator and texts. The texts are read as the column's type, so a filter can be stored and
sent as text. A NULL value never passes a comparison; only ``EMPTY`` and ``OUT`` find it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veil.functions.timewin import last_n_days_bounds

#: Operators and how many texts each takes; None means one or more. ``SAME`` compares text ignoring case. ``DAYS`` takes a
#: number of days, the instant that they end with, and a time zone. ``OUT`` passes what none of the texts names, NULL included.
OPERATORS = {
    "EQ": None, "NE": None, "LT": 1, "LE": 1, "GT": 1, "GE": 1, "BW": 2, "RE": 1, "EMPTY": 0, "SAME": None, "DAYS": 3, "OUT": None
}


@dataclass(frozen=True)
class Condition:
    """``column operator texts``. ``keys`` replaces ``texts`` to compare the ``value_key`` of a list of answers."""

    column: str
    operator: str
    texts: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()


@dataclass(frozen=True)
class AllOf:
    parts: tuple[Filter, ...]


@dataclass(frozen=True)
class AnyOf:
    parts: tuple[Filter, ...]


Filter = Condition | AllOf | AnyOf


def typed_literal(text: str, kind: T.DataType) -> Column:
    """``text`` as a value of a column's type; a text that is none raises ValueError. Times without a zone are UTC."""
    if isinstance(kind, T.StringType):
        return F.lit(text)
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        moment = dt.datetime.fromisoformat(text)
        if moment.tzinfo is not None:
            moment = moment.astimezone(dt.timezone.utc).replace(tzinfo=None)
        zone = "Z" if isinstance(kind, T.TimestampType) else ""
        return F.lit(moment.isoformat(sep=" ") + zone).cast(kind)
    if isinstance(kind, T.DateType):
        return F.lit(dt.date.fromisoformat(text).isoformat()).cast(kind)
    if isinstance(kind, T.BooleanType):
        return F.lit({"true": True, "false": False}[text.lower()]) if text.lower() in ("true", "false") else _refuse(text, kind)
    if isinstance(kind, T.IntegralType):
        return F.lit(int(text)).cast(kind)
    if isinstance(kind, T.FractionalType):
        return F.lit(float(text)).cast(kind)
    if isinstance(kind, T.DecimalType):
        return F.lit(text).cast(kind)
    return _refuse(text, kind)


def _refuse(text: str, kind: T.DataType):
    raise ValueError(f"{text!r} can't be read as {kind.simpleString()}")


def _comparison(operator: str, texts: tuple[str, ...], kind: T.DataType) -> Callable[[Column], Column]:
    if operator == "RE":
        return lambda c: c.cast("string").rlike(texts[0])
    if operator == "SAME":
        return lambda c: F.lower(c.cast("string")).isin([text.lower() for text in texts])
    if operator == "DAYS":
        first, end = last_n_days_bounds(dt.datetime.fromisoformat(texts[1]), int(texts[0]), texts[2])
        if isinstance(kind, T.DateType):
            first, end = first.date(), end.date()
        bounds = [typed_literal(bound.isoformat(), kind) for bound in (first, end)]
        return lambda c: (c >= bounds[0]) & (c < bounds[1])
    values = [typed_literal(text, kind) for text in texts]
    return {
        "EQ": lambda c: c.isin(*values),
        "NE": lambda c: ~c.isin(*values),
        "OUT": lambda c: c.isNull() | ~c.isin(*values),
        "LT": lambda c: c < values[0],
        "LE": lambda c: c <= values[0],
        "GT": lambda c: c > values[0],
        "GE": lambda c: c >= values[0],
        "BW": lambda c: c.between(*values),
    }[operator]


def _condition(condition: Condition, schema: T.StructType) -> Column:
    operator, texts = condition.operator, condition.keys or condition.texts
    if operator not in OPERATORS:
        raise ValueError(f"unknown operator {operator!r}; known are {', '.join(OPERATORS)}")
    wanted = OPERATORS[operator]
    if len(texts) != wanted if wanted is not None else not texts:
        raise ValueError(f"{operator} takes {'one or more texts' if wanted is None else f'{wanted} text(s)'}, not {len(texts)}")
    if condition.column not in schema.fieldNames():
        raise ValueError(f"a filter names the unknown column {condition.column!r}")
    column, kind = F.col(f"`{condition.column}`"), schema[condition.column].dataType

    if not isinstance(kind, T.ArrayType):
        if condition.keys:
            raise ValueError(f"keys need a list of answers, which {condition.column!r} isn't")
        return column.isNull() if operator == "EMPTY" else _comparison(operator, texts, kind)(column)

    if operator == "EMPTY":
        return column.isNotNull() & (F.size(column) == 0)
    element, part = kind.elementType, None
    if isinstance(element, T.StructType):
        part = "value_key" if condition.keys else "value"
        element = element[part].dataType
    elif condition.keys:
        raise ValueError(f"keys need a list of answers, which {condition.column!r} isn't")
    passes = _comparison("EQ" if operator == "NE" else operator, texts, element)
    found = F.exists(column, lambda x: F.coalesce(passes(x[part] if part else x), F.lit(False)))
    return ~found if operator == "NE" else found


def predicate(spec: Filter, schema: T.StructType) -> Column:
    """The filter as a boolean column over a table of this schema; NULL and false both mean that a row doesn't pass.

    On a list, some element must pass, which a NULL does for ``OUT`` only. ``NE`` passes when no element equals a text, ``EMPTY`` when there
    are no elements. A NULL list passes nothing.
    """
    if isinstance(spec, Condition):
        return _condition(spec, schema)
    if not spec.parts:
        raise ValueError("AND and OR need at least one part")
    join = (lambda a, b: a & b) if isinstance(spec, AllOf) else (lambda a, b: a | b)
    return reduce(join, [predicate(part, schema) for part in spec.parts])
