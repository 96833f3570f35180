"""Parsing and validation for the free-text fields of a view event."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, substring_index, when

# Values that clients send when they have no device ID.
PLACEHOLDER_DEVICE_IDS = ("", "NULL", "00000000")

_OCTET_PATTERN = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"{_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}}"


def digits_as_int(column: str) -> Column:
    """Cast a string of ASCII digits to INT; return null for other input or on overflow."""
    text = col(column)
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("int"))


def clean_device_id(column: str = "device_id") -> Column:
    """Return the device ID, or null if it is a placeholder shared by unrelated clients."""
    device_id = col(column)
    return when(~device_id.isin(*PLACEHOLDER_DEVICE_IDS), device_id)


def is_ipv4(column: str = "user_ip") -> Column:
    """Check for a canonical dotted-decimal IPv4 address, without padding or leading zeros."""
    return col(column).rlike(rf"\A{IPV4_PATTERN}\z")


def ipv4_network(column: str, prefix_length: int) -> Column:
    """Return the network address of a canonical IPv4 address for the given prefix length."""
    if prefix_length not in (8, 16, 24):
        raise ValueError(f"prefix length must be 8, 16 or 24, not {prefix_length}")
    num_octets = prefix_length // 8
    return concat(
        substring_index(column, ".", num_octets), lit(".0" * (4 - num_octets))
    )
