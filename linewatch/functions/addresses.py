"""Conversion of IP addresses to SNMP table indexes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    concat,
    conv,
    lit,
    lpad,
    regexp_extract_all,
    size,
    transform,
    when,
)

from linewatch.functions.text import after_first, before, full_match

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IPV6_GROUP = r"[0-9A-Fa-f]{1,4}"
IPV6_GROUPS = rf"{IPV6_GROUP}(?::{IPV6_GROUP}){{0,7}}"


def ip_to_oid_suffix(address: Column) -> Column:
    """Convert an IPv4 or IPv6 address to a dotted OID suffix with one decimal arc per byte.

    Returns null for any other input, such as IPv4 with leading zeros, a zone id, a prefix length or embedded IPv4.
    """
    head, tail = (
        regexp_extract_all(part(address, "::"), lit(IPV6_GROUP), 0)
        for part in (before, after_first)
    )
    num_omitted = 8 - size(head) - size(tail)
    is_compressed = full_match(address, f"(?:{IPV6_GROUPS})?::(?:{IPV6_GROUPS})?")
    is_ipv6 = when(num_omitted > 0, is_compressed).otherwise(
        full_match(address, IPV6_GROUPS)
    )
    groups = concat(head, array_repeat(lit("0"), num_omitted), tail)
    hex_digits = array_join(transform(groups, lambda group: lpad(group, 4, "0")), "")
    octets = transform(
        regexp_extract_all(hex_digits, lit(".."), 0),
        lambda hex_byte: conv(hex_byte, 16, 10),
    )
    return when(full_match(address, rf"{OCTET}(?:\.{OCTET}){{3}}"), address).when(
        is_ipv6, array_join(octets, ".")
    )
