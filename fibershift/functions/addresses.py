"""Column expressions for IPv4 and MAC addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, substring_index, translate, when

from fibershift.functions.columns import ColumnOrName, as_column

OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
IPV4_PATTERN = rf"^{OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}\z"
IPV4_MAX = 2**32 - 1
MAC_SEPARATORS = ":-. "
NORMALIZED_MAC_PATTERN = r"^[0-9A-F]{12}\z"


def ipv4_to_int(address: ColumnOrName) -> Column:
    """Convert a dotted-decimal IPv4 address to its unsigned 32-bit value, or null if it is malformed."""
    octets = [
        substring_index(substring_index(address, ".", position), ".", -1).cast("long")
        for position in (1, 2, 3, 4)
    ]
    address_int = ((octets[0] * 256 + octets[1]) * 256 + octets[2]) * 256 + octets[3]
    return when(as_column(address).rlike(IPV4_PATTERN), address_int)


def prefix_length(mask: ColumnOrName) -> Column:
    """Return the CIDR prefix length of a numeric netmask, or null if its set bits are not a contiguous prefix."""
    host_bits = IPV4_MAX - as_column(mask)
    return when(host_bits.bitwiseAND(host_bits + 1) == 0, bit_count(mask))


def normalize_mac(mac: ColumnOrName) -> Column:
    """Strip the separators from a MAC address and uppercase its hex digits."""
    return translate(mac, "abcdef" + MAC_SEPARATORS, "ABCDEF")
