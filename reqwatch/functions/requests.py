"""Predicates and derived columns for individual requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"\A({_OCTET}\.){{3}}{_OCTET}\z"


def is_success() -> Column:
    return F.col("status_code").between(200, 299)


def is_failed_login() -> Column:
    return F.col("status_code") == 401


def is_server_error() -> Column:
    return F.col("status_code") >= 500


def request_path() -> Column:
    """Return the endpoint without its query string."""
    return F.substring_index("endpoint", "?", 1)


def is_ipv4(address: Column) -> Column:
    """Return whether the entire string is a dotted-decimal IPv4 address, with no whitespace, port or leading zeros."""
    return address.rlike(_IPV4)


def extract_subnet(address: Column) -> Column:
    """Return the /16 subnet of an IPv4 address in CIDR notation."""
    return F.concat(F.substring_index(address, ".", 2), F.lit(".0.0/16"))
