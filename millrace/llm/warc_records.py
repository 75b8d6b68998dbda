"""Encode and decode WARC/1.1 records (ISO 28500), one per gzip member, and build their index keys."""

import hashlib
import re
import string
import uuid
import zlib
from urllib.parse import quote

UNKNOWN_TARGET = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_DEFAULT_PORTS = {"http": "80", "https": "443"}
_URL = re.compile(
    r"([a-z][a-z0-9+.-]*)://(?:[^/?]*@)?([^/?]*?)(?::(\d*))?(/[^?]*)?(?:\?(.*))?"
)


def target_uri(url: str | None) -> str:
    """Percent-encode a URL to printable ASCII without spaces, so that it is safe in headers and index lines."""
    return quote(url, safe=string.punctuation) if url else UNKNOWN_TARGET


def host_key(host: str) -> str:
    """Reverse a hostname's labels, dropping a leading "www". IP addresses are left unchanged."""
    host = re.sub(r"^www\d*\.", "", host.lower().strip("."))
    return (
        host
        if re.fullmatch(r"[\d.]+|\[.*]", host)
        else ",".join(reversed(host.split(".")))
    )


def url_key(url: str | None) -> str:
    """The sort key of a URL, such as ``com,example,blog)/a?x=1&y=2``, which keeps a domain's pages together.

    Case, scheme, user, default port, trailing slash, parameter order and fragment make no difference.
    """
    normalized = target_uri(url).lower().partition("#")[0]
    if not (match := _URL.fullmatch(normalized)):
        return normalized
    scheme, host, port, path, query = match.groups("")
    port = f":{port}" if port not in ("", _DEFAULT_PORTS.get(scheme)) else ""
    query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{host_key(host)}{port}){path.rstrip('/') or '/'}{query}"


def _record_id(page_id: int | None, url: str | None, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page_id, url, digest, date))).urn}>"


def encode_record(page: dict, date: str, gzip_level: int) -> tuple[bytes, dict]:
    """Encode a page as a gzipped WARC record, and return the record and its header.

    ``page`` has ``page_id``, ``url``, ``payload`` and ``original``, which is None for a response and holds the
    original response's page_id and url for a revisit. A revisit keeps the HTTP header and omits the payload.
    """
    payload = page["payload"]
    original = page["original"]
    digest = hashlib.sha256(payload).hexdigest()
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if original else payload)
    header = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        header |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], digest, date
            ),
            "WARC-Refers-To-Target-URI": target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in header.items() if value is not None),
    ]
    return (
        zlib.compress(
            _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""]),
            gzip_level,
            _GZIP_WBITS,
        ),
        header,
    )


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    fields = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body


def decode_record(member: bytes) -> dict:
    """Decode a gzipped WARC record. Raises ``ValueError`` if a response's payload does not match its digest."""
    header, body = _split_message(zlib.decompress(member, _GZIP_WBITS))
    http_header, payload = _split_message(body[: int(header["content-length"])])
    digest = header["warc-payload-digest"].removeprefix("sha256:")
    is_revisit = header["warc-type"] == "revisit"
    if not is_revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"The payload of record {header['warc-record-id']} is damaged")
    page_id, refers_to = (
        int(header[name]) if name in header else None
        for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id,
        "url": header["warc-target-uri"],
        "record_type": header["warc-type"],
        "payload_bytes": (
            int(http_header["content-length"]) if is_revisit else len(payload)
        ),
        "payload_digest": digest,
        "refers_to": refers_to,
        "refers_to_url": header.get("warc-refers-to-target-uri"),
        "payload": None if is_revisit else payload,
    }
