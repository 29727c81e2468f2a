"""Stable numeric ids for names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296


def _c(name: Column | str) -> Column:
    return F.col(name) if isinstance(name, str) else name


def string_hash_id(name: Column | str) -> Column:
    """The 32-bit string hash of ``name`` read as an unsigned number; null stays null.

    Starting from 0, every UTF-16 code unit ``u`` of the name updates ``h = (31 * h + u) mod 2^32``, so the
    empty name gives 0, ``é`` gives 233, and ``Aa`` and ``BB`` both give 2112. This is exactly the JVM's
    ``String.hashCode``, so the JVM computes it directly through the built-in ``reflect`` function: one call
    per row, no Python and no lookup table. ``string_hash_id_expression`` states the same hash with
    built-in array functions, for engines where ``reflect`` is unavailable.

    Catalyst treats ``reflect`` as non-deterministic, so filters on the hashed id are not pushed below
    this projection: filter on the source columns first, and compare ids with ``hash_id_of`` constants.
    """
    col = _c(name)
    signed = F.reflect(F.lit("java.util.Objects"), F.lit("hashCode"), col).cast("bigint")
    return F.when(col.isNotNull(), F.pmod(signed, F.lit(_TWO_POW_32)))


def string_hash_id_expression(name: Column | str) -> Column:
    """The same hash as ``string_hash_id``, folded over the UTF-16 code units with ``aggregate``.

    The code units come from the UTF-16BE bytes in hex, four digits per unit. About ten times slower than
    ``string_hash_id`` but free of reflection.
    """
    col = _c(name)
    units = F.regexp_extract_all(F.hex(F.encode(col, "UTF-16BE")), F.lit("[0-9A-F]{4}"), 0)
    return F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda acc, unit: (acc * 31 + F.conv(unit, 16, 10).cast("bigint")) % _TWO_POW_32,
    )


def hash_id_of(name: str) -> int:
    """The id of one known name, computed once on the driver (for filters on a constant station)."""
    data = name.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) % _TWO_POW_32
    return h
