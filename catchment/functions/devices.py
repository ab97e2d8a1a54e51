"""Expressions for advertising IDs and IP addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnotnull, when, xxhash64

# Every device that limits ad tracking sends this ID.
ZERO_DEVICE_ID = "00000000-0000-0000-0000-000000000000"

_OCTET = "(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
IPV4_PATTERN = rf"{_OCTET}(\.{_OCTET}){{3}}"


def is_valid_device_id() -> Column:
    """Check that ``device_id`` identifies a single device: not null, empty or all zeros. Never returns null."""
    return expr(f"device_id IS NOT NULL AND device_id NOT IN ('', '{ZERO_DEVICE_ID}')")


def hash_device_id() -> Column:
    """Hash a non-null ``device_id`` to 64 bits for use in sketches, which would otherwise skip empty strings."""
    return when(isnotnull("device_id"), xxhash64("device_id"))


def ipv4_to_long(address: str) -> Column:
    """Convert a dotted IPv4 address to a long, or null if malformed. Zero-padded octets are parsed as decimal."""
    return expr(ipv4_to_long_sql(address))


def ipv4_to_long_sql(address: str) -> str:
    """Return the SQL for ``ipv4_to_long``, given a column name or SQL expression."""
    octets = [
        f"bigint(substring_index(substring_index({address}, '.', {n}), '.', -1))"
        for n in (1, 2, 3, 4)
    ]
    long_sql = " + ".join(
        f"{octet} * {256**exponent}" for exponent, octet in enumerate(reversed(octets))
    )
    return rf"if({address} RLIKE r'\A{IPV4_PATTERN}\z', {long_sql}, NULL)"
