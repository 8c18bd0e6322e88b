"""SQL expressions for trimming and padding strings."""


def trim_controls(text: str) -> str:
    """Strip leading and trailing characters up to U+0020. Spark's ``trim`` removes only spaces."""
    return rf"regexp_extract({text}, r'(?s)^[\x00-\x20]*+(.*[^\x00-\x20])', 1)"


def pad_right(text: str, width: int) -> str:
    """Right-pad with spaces to ``width`` characters, without truncating longer strings."""
    return f"rpad({text}, greatest(length({text}), {width}))"


def pad_left(text: str, width: int) -> str:
    """Left-pad with spaces to ``width`` characters, without truncating longer strings."""
    return f"lpad({text}, greatest(length({text}), {width}))"
