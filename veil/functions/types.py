"""Object types of governed records and the permission names derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six object types a record can have, in canonical spelling.
OBJECT_TYPES = ("Engagement", "Contract", "Assessment", "Asset", "Risk", "Incident")

# A legacy raw spelling (compared case-insensitively) that stands for Assessment.
LEGACY_TYPE_ALIASES = {"assessment_v2": "Assessment"}

# Field-level permission suffixes: holding the advanced one also satisfies the basic one.
BASIC_VIEW = ".fields.basic.view"
ADVANCED_VIEW = ".fields.advanced.view"


def object_type(raw: Column) -> Column:
    """Map a raw record type to its object type.

    The raw text, trimmed of blanks and compared ignoring case, is matched
    against the six names and the legacy aliases; anything else passes through
    unchanged (NULL stays NULL).
    """
    key = F.lower(F.trim(raw))
    expr = None
    for name in OBJECT_TYPES:
        expr = F.when(key == name.lower(), F.lit(name)) if expr is None else expr.when(key == name.lower(), F.lit(name))
    for alias, name in LEGACY_TYPE_ALIASES.items():
        expr = expr.when(key == alias, F.lit(name))
    return expr.otherwise(raw)


def permission_prefix(object_type_col: Column) -> Column:
    """Plural lower-case form of a type, the prefix of its permission names."""
    return F.concat(F.lower(object_type_col), F.lit("s"))


def plural_lower(name: str) -> str:
    return name.lower() + "s"


def satisfied_names(perm: Column) -> Column:
    """Array of permission names a held permission satisfies (itself, plus basic for advanced)."""
    downgraded = F.replace(perm, F.lit(".advanced."), F.lit(".basic."))
    return F.array_distinct(F.array(perm, downgraded))
