"""SQL expressions for working with IPv4 addresses as integers."""

IPV4_BITS = 32

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
IPV4_PATTERN = rf"{_OCTET}(?:\.{_OCTET}){{3}}"


def ipv4_to_int(address: str) -> str:
    """Convert a dotted-decimal IPv4 address to its 32-bit value, or null if it is invalid."""
    octet_sum = " + ".join(
        f"shiftleft(try_cast(split_part({address}, '.', {position}) AS bigint), {IPV4_BITS - 8 * position})"
        for position in range(1, 5)
    )
    return rf"if({address} RLIKE r'^{IPV4_PATTERN}\z', {octet_sum}, NULL)"


def network_prefix(address: str, prefix_length: str) -> str:
    """Extract the leading ``prefix_length`` bits of an :func:`ipv4_to_int` value."""
    return f"shiftright({address}, {IPV4_BITS} - {prefix_length})"
