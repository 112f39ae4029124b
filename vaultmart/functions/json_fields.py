"""Typed extraction of fields from JSON text.

Every document is parsed once with ``from_json`` against a schema whose leaves
are all strings, so a number keeps its value as text and a string keeps its
exact characters.  The text is then converted per field.  Keys are matched
exactly and case-sensitively: a missing key, a JSON null or a differently
spelled key gives NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# conversions understood by FieldSpec.kind
KINDS = ("text", "integer", "date", "money", "rating", "rounded_integer")


@dataclass(frozen=True)
class FieldSpec:
    """One output column read from a JSON path.

    kind: ``text`` as given; ``integer`` a whole number (fractions round half
    up); ``rounded_integer`` the same, named for quantities such as stock;
    ``date`` from ISO text; ``money`` decimal(10,2) rounded half up from a JSON
    number or numeric string; ``rating`` decimal(3,2) rounded half up.
    """

    column: str
    path: tuple[str, ...]
    kind: str = "text"


def _schema_for(specs: list[FieldSpec]) -> T.StructType:
    tree: dict = {}
    for s in specs:
        node = tree
        for part in s.path[:-1]:
            node = node.setdefault(part, {})
        node.setdefault(s.path[-1], None)

    def build(node: dict) -> T.StructType:
        return T.StructType(
            [T.StructField(k, T.StringType() if v is None else build(v), True) for k, v in node.items()]
        )

    return build(tree)


def _convert(text: Column, kind: str, strict: bool) -> Column:
    def cast(c: Column, to: str) -> Column:
        return c.cast(to) if strict else c.try_cast(to)

    if kind == "text":
        return text
    if kind in ("integer", "rounded_integer"):
        return cast(F.round(cast(text, "decimal(38,6)"), 0), "bigint")
    if kind == "date":
        return cast(text, "date")
    if kind == "money":
        return cast(F.round(cast(text, "decimal(38,10)"), 2), "decimal(10,2)")
    if kind == "rating":
        return cast(F.round(cast(text, "decimal(38,10)"), 2), "decimal(3,2)")
    raise ValueError(f"unknown field kind {kind!r}; expected one of {KINDS}")


def extract_fields(
    df: DataFrame, json_col: str, specs: list[FieldSpec], keep: list[str] | None = None, strict: bool = False
) -> DataFrame:
    """Parse ``json_col`` once and add one typed column per spec.

    ``keep`` lists input columns carried through unchanged.  With ``strict`` a
    value that does not convert raises (ANSI casts); by default it becomes NULL
    so that the quality rules downstream report it.
    """
    parsed = F.from_json(F.col(json_col), _schema_for(specs))
    tmp = "__doc"
    base = df.select(*(keep or []), parsed.alias(tmp))
    out = [F.col(k) for k in (keep or [])]
    for s in specs:
        text = F.col(tmp + "." + ".".join(f"`{p}`" for p in s.path))
        out.append(_convert(text, s.kind, strict).alias(s.column))
    return base.select(*out)
