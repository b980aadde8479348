"""IP address expressions: validity, family, IPv4 integer and prefix join key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Addresses per prefix block used as the lookup's join key (a /16 block).
BLOCK_SIZE = 65536

# Dotted IPv4: exactly four parts of 1-3 decimal digits (each 0-255, checked separately).
IPV4_PATTERN = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})\z"


def _ipv6_pattern() -> str:
    """Regular expression of the IPv6 text forms: full, '::'-compressed and IPv4-suffixed."""
    h = "[0-9A-Fa-f]{1,4}"
    octet = r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
    v4 = rf"{octet}\.{octet}\.{octet}\.{octet}"

    def groups(n: int) -> str:
        return "" if n == 0 else f"{h}(:{h}){{{n - 1}}}" if n > 1 else h

    forms = [f"({h}:){{7}}{h}", f"({h}:){{6}}{v4}"]
    for width, tail in ((8, ""), (6, v4)):
        # '::' stands for at least one group; left + right groups make at most width - 1.
        for left in range(width):
            for right in range(width - left):
                rhs = groups(right)
                if tail:
                    rhs = f"{rhs}:{tail}" if right else tail
                forms.append(f"{groups(left)}::{rhs}")
    return "^(" + "|".join(f"({f})" for f in forms) + r")\z"


IPV6_PATTERN = _ipv6_pattern()


def ipv4_number(text: Column) -> Column:
    """Integer of a valid dotted IPv4 text; NULL for anything else."""
    pieces = F.split(text, r"\.", 4)
    parts = [F.get(pieces, i).try_cast("long") for i in range(4)]
    in_range = parts[0] <= 255
    for p in parts[1:]:
        in_range = in_range & (p <= 255)
    number = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(text.rlike(IPV4_PATTERN) & in_range, number)


def is_ipv6(text: Column) -> Column:
    """True for a valid IPv6 text."""
    return text.rlike(IPV6_PATTERN)


def block_key(ipv4: Column) -> Column:
    """The first address of the 65,536-address block holding ``ipv4``."""
    return ipv4 - F.pmod(ipv4, F.lit(BLOCK_SIZE))


def ip_fields(text: Column) -> Column:
    """Struct of host, family, ipv4 and join_key for an address text (all NULL when invalid)."""
    v4 = ipv4_number(text)
    family = F.when(v4.isNotNull(), F.lit(4)).when(is_ipv6(text), F.lit(6))
    return F.struct(
        F.when(family.isNotNull(), text).alias("host"),
        family.cast("int").alias("family"),
        v4.alias("ipv4"),
        block_key(v4).alias("join_key"),
    )
