"""Validation and normalization of the device advertising id (``ifa``)."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, translate, unhex, when

from adtally.functions.columns import as_column

ID_LENGTH = 32

# Sentinel id reported by devices that have ad tracking disabled.
ZERO_ID = "0" * ID_LENGTH


def is_valid_device(ifa: Column | str = "ifa") -> Column:
    """Return whether the id has 32 characters and is not all zeros, or null for a null id."""
    ifa = as_column(ifa)
    return (length(ifa) == ID_LENGTH) & (ifa != ZERO_ID)


def normalize_device_id(ifa: Column | str = "ifa") -> Column:
    """Remove spaces and hyphens and lowercase A-Z, leaving other characters unchanged."""
    return translate(as_column(ifa), ascii_uppercase + " -", ascii_lowercase)


def is_hex_device(device_id: Column | str) -> Column:
    """Return whether a normalized id is valid and contains only hexadecimal digits."""
    return is_valid_device(device_id) & ~as_column(device_id).rlike("[^0-9a-f]")


def pack_device_id(ifa: Column | str = "ifa") -> Column:
    """Encode the id as a collision-free binary key, half the size for a well-formed id."""
    ifa = as_column(ifa)
    # Pad malformed ids beyond 16 bytes so they cannot collide with a packed id.
    padded = concat(ifa, lit(ZERO_ID)).cast("binary")
    return when(ifa.rlike(rf"\A[0-9a-f]{{{ID_LENGTH}}}\z"), unhex(ifa)).otherwise(
        padded
    )
