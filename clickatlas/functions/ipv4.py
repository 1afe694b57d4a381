"""IPv4 text to numbers: dotted addresses and CIDR blocks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One octet: any leading zeros, then a decimal number 0 to 255.
_OCTET = r"0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# Exactly four octets and nothing else; \z is the very end of the text, so
# not even a trailing line break is accepted.
_DOTTED = r"^" + r"\.".join([_OCTET] * 4) + r"\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ip_number(address: str | Column) -> Column:
    """The unsigned 32-bit value of a dotted IPv4 address as a long.

    Valid text is exactly four dot-separated decimal numbers 0 to 255; leading
    zeros are read as decimal. NULL for NULL, empty, three or five numbers,
    octets over 255, signs, spaces, line breaks, IPv6 text or words.
    """
    text = _col(address)
    value = F.aggregate(F.split(text, r"\."), F.lit(0).cast("long"),
                        lambda acc, octet: acc * 256 + octet.cast("long"))
    return F.when(text.rlike(_DOTTED), value)


def cidr_address(network: str | Column) -> Column:
    """The number of the address before the first '/' of a CIDR text, or NULL."""
    return ip_number(F.split_part(_col(network), F.lit("/"), F.lit(1)))


def cidr_length(network: str | Column) -> Column:
    """The prefix length after the first '/' of a CIDR text: a decimal 0 to 32, or NULL."""
    text = _col(network)
    has_slash = F.instr(text, "/") > 0
    rest = text.substr(F.instr(text, "/") + 1, F.lit(1 << 30))
    shaped = has_slash & rest.rlike(r"^[0-9]+\z")
    length = rest.try_cast("int")
    return F.when(shaped & (length <= 32), length)


def host_bits_clear(net: Column, plen: Column) -> Column:
    """True when no address bit below the prefix length is set."""
    low_bits = F.call_function("shiftleft", F.lit(1).cast("long"), 32 - plen) - 1
    return net.bitwiseAND(low_bits) == 0


def masked(number: Column, plen: int) -> Column:
    """The network number of a /plen block that holds the address; NULL for a NULL address."""
    if plen == 0:
        return F.when(number.isNotNull(), F.lit(0).cast("long"))
    return F.shiftleft(F.shiftright(number, 32 - plen), 32 - plen)
