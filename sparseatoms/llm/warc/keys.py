"""SURT-style URL keys: the host is reversed so that captures of a domain sort together."""

from __future__ import annotations

import re
import string
from urllib.parse import quote

URL_PATTERN = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9+.-]*+)://)?(?:[^/?#@]*+@)?"
    r"(?P<host>\[[^/?#\]]*+\]|[^/?#:]*+)(?P<port>:[^/?#]*+)?(?P<path>[^?#]*+)\??(?P<query>[^#]*+)"
)
DEFAULT_PORTS = {"http": ":80", "https": ":443"}

# Keys are printable ASCII without spaces, so these sentinels sort before and after any key suffix.
BEFORE_ANY, AFTER_ANY = " ", "\x7f"


def percent_encode_url(url: str) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters in a URL."""
    return quote(url, safe=string.punctuation)


def url_key(url: str | None) -> str:
    """`https://www.Example.com/A?y=1&x=2#top` gives `com,example)/a?x=2&y=1`.

    Any text gives some key, and null gives that of the empty URL.
    """
    parts = URL_PATTERN.match(percent_encode_url((url or "").strip()).lower())
    host = parts["host"].removeprefix("www.").rstrip(".")
    if not re.fullmatch(r"[\d.]+|\[.*", host):
        host = ",".join(reversed(host.split(".")))
    port = (
        parts["port"]
        if parts["port"] not in (None, DEFAULT_PORTS.get(parts["scheme"]))
        else ""
    )
    query = "&".join(sorted(filter(None, parts["query"].split("&"))))
    return f"{host}{port}){parts['path'] or '/'}{'?' if query else ''}{query}"


def key_ranges(url: str | None, scope: str) -> list[tuple[str, str]]:
    """Return the half-open key ranges that match `url` at the given `scope`."""
    key = url_key(url)
    if scope == "exact":
        return [(key, key + BEFORE_ANY)]
    host = key.partition(")")[0]
    prefixes = {
        "prefix": [key],
        "host": [f"{host})"],
        "domain": [f"{host}{sep}" for sep in "),:"],
    }
    return [(prefix, prefix + AFTER_ANY) for prefix in prefixes[scope]]
