"""Parsing identity claims (JSON text) into a typed access context.

A field that is absent, JSON null or of another JSON type parses to NULL;
unknown fields are ignored; a claim that is NULL, empty, not a JSON object or
truncated parses to a context whose six fields are all NULL.  Parsing goes
through Spark's VARIANT type so the JSON type of each field is known exactly
(``"tenant": "1"`` is text, not a number).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_DDL = "tenant INT, user STRING, org STRING, mode STRING, root STRING, permissions ARRAY<STRING>"
TEXT_FIELDS = ("user", "org", "mode", "root")

# Claim problems that put a row in quarantine.
REASON_NULL = "null_claim"
REASON_EMPTY = "empty_claim"
REASON_INVALID = "invalid_json"
REASON_NOT_OBJECT = "not_an_object"


def _field(doc: Column, name: str) -> Column:
    return F.try_variant_get(doc, f"$.{name}", "variant")


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _whole_json(claim: Column) -> Column:
    """The claim as a VARIANT, NULL unless all of its text is one JSON value.

    The parser stops after the first value and ignores what follows. Text that can stand both in a list and in an object
    can't be more than one value.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), claim, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"claim":'), claim, F.lit("}")))
    return F.when(listed.isNotNull() & named.isNotNull(), F.try_parse_json(claim))


def parse_claim(claim: Column) -> Column:
    """Claim text -> struct<tenant, user, org, mode, root, permissions>."""
    doc = _whole_json(claim)
    is_object = F.coalesce(F.startswith(_json_type(doc), F.lit("OBJECT")), F.lit(False))
    obj = F.when(is_object, doc)

    tenant_v = _field(obj, "tenant")
    tenant = F.when(_json_type(tenant_v) == "BIGINT", F.try_variant_get(tenant_v, "$", "int"))

    fields = {"tenant": tenant.cast("int")}
    for name in TEXT_FIELDS:
        v = _field(obj, name)
        fields[name] = F.when(_json_type(v) == "STRING", F.try_variant_get(v, "$", "string"))
    perms_v = _field(obj, "permissions")
    fields["permissions"] = F.when(
        _json_type(perms_v).isin("ARRAY<STRING>", "ARRAY<VOID>"), F.try_variant_get(perms_v, "$", "array<string>")
    )
    return F.struct(*[fields[k].alias(k) for k in ("tenant", "user", "org", "mode", "root", "permissions")])


def claim_problem(claim: Column) -> Column:
    """Why a claim does not parse, or NULL when it is a JSON object."""
    doc = _whole_json(claim)
    return (
        F.when(claim.isNull(), F.lit(REASON_NULL))
        .when(F.trim(claim) == "", F.lit(REASON_EMPTY))
        .when(doc.isNull(), F.lit(REASON_INVALID))
        .when(~F.startswith(_json_type(doc), F.lit("OBJECT")), F.lit(REASON_NOT_OBJECT))
    )
