"""Format pages as WARC 1.1 response or revisit records, and parse individual records."""

import base64
import hashlib
import string
import uuid
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 of a payload, the conventional WARC digest format."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_target_uri(url: str | None, page_id: int | None) -> str:
    """Percent-encode a URL for use in a header, falling back to a URN built from the page id."""
    return quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"


def format_record(page: dict, date: str) -> tuple[bytes, dict[str, str]]:
    """Serialize a page as a WARC record and return its bytes and header fields.

    ``page`` has ``page_id, url, payload, refers_to, original_url``. If ``refers_to`` is set, the
    record is a revisit, which keeps the HTTP header and omits the payload.
    """
    digest = payload_digest(page["payload"])
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d%b"
        % (len(page["payload"]), _BLANK_LINE)
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _build_record_id(page["page_id"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(page["url"], page["page_id"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if page["refers_to"] is None:
        block += page["payload"]
    else:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_id(page["refers_to"], digest, date),
            "WARC-Refers-To-Target-URI": build_target_uri(
                page["original_url"], page["refers_to"]
            ),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["refers_to"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE,
        fields,
    )


def parse_record(record: bytes) -> dict:
    """Parse a WARC record. Raises ``ValueError`` on a truncated block or a SHA-1 mismatch."""
    header, _, body = record.partition(_BLANK_LINE)
    fields = _fields(header)
    content_length = _try_parse_int(fields.get("content-length"))
    if (
        not header.startswith(b"WARC/")
        or content_length is None
        or content_length > len(body)
    ):
        raise ValueError("This is not a whole WARC record")

    payload, http_fields = body[:content_length], {}
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_BLANK_LINE)
        http_fields = _fields(http_header)

    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    declared_digest = (
        declared_digest.upper()
        if (algorithm.lower(), len(declared_digest)) == ("sha1", 32)
        else None
    )
    if fields.get("warc-type") == "revisit":
        payload = None
        payload_bytes = _try_parse_int(http_fields.get("content-length"))
        digest = declared_digest
    else:
        payload_bytes = len(payload)
        digest = payload_digest(payload)
        if declared_digest not in (None, digest):
            raise ValueError(
                "The payload does not have the digest that its record states"
            )
    return {
        "page_id": _try_parse_int(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "refers_to": _try_parse_int(fields.get("refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_bytes": payload_bytes,
        "payload_digest": digest,
        "payload": payload,
    }


def _build_record_id(page_id: int | None, digest: str, date: str) -> str:
    """Build a deterministic record id, so a revisit can derive the id of its response."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}/{date}').urn}>"


def _fields(header: bytes) -> dict[str, str]:
    """Parse the ``Name: value`` headers after the first line, unfolding continuation lines."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _try_parse_int(value: str | None) -> int | None:
    return int(value) if value and value.removeprefix("-").isdecimal() else None
