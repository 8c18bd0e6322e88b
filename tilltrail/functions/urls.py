"""URL parsing expressions. Logged URLs are often malformed, so these use string functions instead of ``parse_url``."""


def strip_query(url: str) -> str:
    """Remove the query string and fragment, starting at the first ``?`` or ``#``."""
    return f"substring_index(substring_index({url}, '?', 1), '#', 1)"


def extract_host(url: str) -> str:
    """Extract the lowercase host of an HTTP(S) URL, dropping one leading ``www.``; empty for any other input."""
    return rf"lower(regexp_extract({url}, r'(?i)^https?://(?:www\.)?([^/:?#]*)', 1))"


def normalize_route(path: str) -> str:
    """Replace each all-digit path segment with ``{id}``."""
    return rf"regexp_replace({path}, r'(?<![^/])\d++(?![^/])', '{{id}}')"


def extract_section(path: str) -> str:
    """Extract the path prefix before the second slash."""
    return f"substring_index({path}, '/', 2)"


def extract_query_parameter(resource: str, name: str) -> str:
    """Extract the undecoded value of the first query parameter with this name, or an empty string if absent."""
    return (
        rf"regexp_extract({resource}, r'(?s)^[^?]*+\?(?:.*?&)??\Q{name}\E=([^&]*)', 1)"
    )


def url_decode(value: str) -> str:
    """Decode ``+`` and percent escapes, yielding null for malformed escapes or invalid UTF-8."""
    decoded = f"try_url_decode({value})"
    return rf"if({value} RLIKE '%(?![0-9A-Fa-f]{{2}})' OR contains({decoded}, '\ufffd'), NULL, {decoded})"
