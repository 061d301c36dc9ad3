"""Typed lookups in the event export's key/value bags.

``event_params`` and ``user_properties`` are arrays of ``{key, value}``
structs.  A lookup takes the first element with the key, NULL when absent.
It is written as ``array_position`` over the array of keys plus a 0-based
``get`` on the array of values: both are code-generated expressions, and
the key array is extracted once per row however many keys are looked up
(a ``filter`` lambda per key would be interpreted row by row).
``map_from_entries`` is avoided on purpose: it fails on repeated keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _first(bag: str, key: str, field: str) -> Column:
    pos = F.array_position(F.col(f"{bag}.key"), F.lit(key))
    return F.get(F.col(f"{bag}.value.{field}"), (pos - 1).cast("int"))


def param_int(key: str, bag: str = "event_params") -> Column:
    """int_value of the first event parameter named ``key``."""
    return _first(bag, key, "int_value")


def param_str(key: str, bag: str = "event_params") -> Column:
    """string_value of the first event parameter named ``key``."""
    return _first(bag, key, "string_value")


def user_prop(key: str, bag: str = "user_properties") -> Column:
    """string_value of the first user property named ``key``."""
    return _first(bag, key, "string_value")
