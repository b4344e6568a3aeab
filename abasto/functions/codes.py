"""Material and work-order code normalization, and keys for matching lines across extracts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnotnull, sha2, when

from abasto.functions.sqltext import literal, quoted

# Matches leading zeros, the significant digits (group 1), and the ".0" that spreadsheets append.
_NUMERIC_CODE = literal(r"\A(?:0(?=[0-9]))*+([0-9]++)(?:\.0++)?\z")


def normalize_code(column: str) -> Column:
    """Normalize a code: ``000123`` and ``123.0`` become ``123``; empty and ``nan`` become null."""
    code = quoted(column)
    return expr(f"IF({code} IN ('', 'nan'), NULL, {_strip_zero_padding(code)})")


def is_numeric_code(column: str) -> Column:
    """Return whether the code is numeric, allowing leading zeros and a ``.0`` suffix."""
    return expr(f"{quoted(column)} RLIKE {_NUMERIC_CODE}")


def numeric_code_or_null(column: str) -> Column:
    """Return the normalized code if it is numeric, or null for free text such as ``Unknown``."""
    return when(is_numeric_code(column), expr(_strip_zero_padding(quoted(column))))


def serialize_key(*columns: str) -> Column:
    """Serialize the key columns as a JSON array, so (12, 310) and (123, 10) do not collide."""
    parts = ", ".join(f"CAST({quoted(column)} AS string)" for column in columns)
    return expr(f"to_json(array({parts}))")


def hash_key(*columns: str) -> Column:
    """Return the SHA-256 hash of :func:`serialize_key`."""
    return sha2(serialize_key(*columns), 256)


def req_key() -> Column:
    """Return the published hash key of a requisition line. ``material`` must be normalized."""
    return hash_key("req_no", "material", "req_item")


def po_key(item_col: str = "po_item") -> Column:
    """Return the published hash key of an order line, or null if the order number is null."""
    return when(isnotnull("po_no"), hash_key("po_no", "material", item_col))


def order_ref(item_col: str = "po_item") -> Column:
    """Return the key used to group and join order lines.

    It has the same equality and null semantics as :func:`po_key`, but is a third of the size,
    compresses in shuffles and needs no hashing.
    """
    item_sql = f"coalesce(CAST({quoted(item_col)} AS string), '')"
    return expr(f"concat(po_no, '/', {item_sql}, '/', coalesce(material, ''))")


def _strip_zero_padding(code: str) -> str:
    may_be_padded = f"{code} LIKE '0%' OR {code} LIKE '%.%'"
    return f"IF({may_be_padded}, regexp_replace({code}, {_NUMERIC_CODE}, '$1'), {code})"
