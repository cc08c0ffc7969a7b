"""Build and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import string
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

from slowfleet.scaling.python_tasks import register_pickle_by_value

VERSION = b"WARC/1.1"
BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = 16 + zlib.MAX_WBITS
COMPRESSION_LEVEL = 3
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension fields, which other readers ignore.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"


class Record(NamedTuple):
    """A record's WARC header fields and HTTP message body."""

    fields: dict[str, str]
    payload: bytes


class Capture(NamedTuple):
    """The id and URL of a captured page."""

    page_id: int | None
    url: str | None

    @property
    def target(self) -> str:
        """The URL, percent-encoded to be safe in a header line, or about:blank if it is missing."""
        return quote(self.url, safe=string.punctuation) if self.url else "about:blank"

    def record_id(self, digest: str) -> str:
        """Return a deterministic record id, so a revisit can reference its response without a lookup."""
        return _urn(f"{self.target} {self.page_id} {digest}")


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, following web archive convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _urn(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: slowfleet\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Capture, payload: bytes, digest: str, date: str, original: Capture | None
) -> bytes:
    """Build a response record, or a revisit record with only the HTTP headers if the page duplicates `original`."""
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page.page_id,
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if not original:
        return _build_gzip_member(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(digest),
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
        REFERS_TO_PAGE_ID: original.page_id,
    }
    return _build_gzip_member(fields | revisit_fields, http_header)


def parse_record(gzip_member: bytes) -> Record:
    """Decompress and parse one record, raising an error if it is corrupt."""
    header, _, rest = zlib.decompress(gzip_member, GZIP_WBITS).partition(BLANK_LINE)
    version, *lines = header.split(b"\r\n")
    fields = {
        name: value.strip()
        for name, _, value in (line.decode().partition(":") for line in lines)
    }
    if version != VERSION or len(rest) != int(fields["Content-Length"]) + len(
        BLANK_LINE
    ):
        raise ValueError("Not a whole WARC record")
    return Record(fields, rest.removesuffix(BLANK_LINE).partition(BLANK_LINE)[2])


def _urn(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_gzip_member(fields: dict[str, object], block: bytes) -> bytes:
    lines = [
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    ]
    header = b"\r\n".join([VERSION, *lines, b"Content-Length: %d" % len(block)])
    return zlib.compress(
        header + BLANK_LINE + block + BLANK_LINE, COMPRESSION_LEVEL, GZIP_WBITS
    )


register_pickle_by_value(__name__)
