"""Hash keys and change fingerprints of the Data Vault layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(key: str | Column) -> Column:
    """Lower-case hex MD5 of the business key as text, untrimmed and case kept (1 -> c4ca...849b)."""
    return F.md5(_col(key).cast("string"))


def link_hash_key(*hub_keys: str | Column) -> Column:
    """MD5 of the participating hub hash keys written one after another with no separator."""
    return F.md5(F.concat(*[_col(k) for k in hub_keys]))


def hash_diff(columns: list[str | Column], null_as_empty: bool = True, separator: str = "") -> Column:
    """Change fingerprint over attribute columns.

    ``null_as_empty`` takes a NULL attribute as the empty string (the customer
    fingerprint); otherwise one NULL attribute makes the fingerprint NULL (the
    product fingerprint).  ``separator`` can be set so that ("ab", "c") and
    ("a", "bc") no longer collide; the default joins with nothing.
    """
    parts = [_col(c).cast("string") for c in columns]
    if null_as_empty:
        return F.md5(F.concat_ws(separator, *[F.coalesce(p, F.lit("")) for p in parts]))
    if separator:
        joined = [parts[0]]
        for p in parts[1:]:
            joined += [F.lit(separator), p]
        return F.md5(F.concat(*joined))
    return F.md5(F.concat(*parts))


def compact_text(c: str | Column) -> Column:
    """A text as bytes that are equal only for equal texts: hash keys and UUIDs take half of their length.

    Their hexadecimal digits do not compress, so they are what moves when rows are grouped or joined by them.
    """
    c = _col(c)
    digits = F.unhex(F.replace(c, F.lit("-"), F.lit("")))
    return (
        F.when((F.length(c) == 36) & c.rlike(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"), F.concat(F.unhex(F.lit("02")), digits))
        .when((F.length(c) == 32) & c.rlike(r"^[0-9a-f]{32}\z"), F.concat(F.unhex(F.lit("01")), F.unhex(c)))
        .otherwise(F.concat(F.unhex(F.lit("00")), c.cast("binary")))
    )


def full_text(c: str | Column) -> Column:
    """The text that ``compact_text`` was given."""
    c = _col(c)
    kind, rest = F.substring(c, 1, 1), F.substring(c, 2, 2**31 - 1)
    parts = ((2, 4), (6, 2), (8, 2), (10, 2), (12, 6))
    return (
        F.when(kind == F.unhex(F.lit("02")), F.lower(F.concat_ws("-", *[F.hex(F.substring(c, at, n)) for at, n in parts])))
        .when(kind == F.unhex(F.lit("01")), F.lower(F.hex(rest)))
        .otherwise(rest.cast("string"))
    )
