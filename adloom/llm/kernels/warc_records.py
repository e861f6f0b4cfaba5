"""Read and write WARC 1.1 records and the Zstandard framing of ``.warc.zst`` files."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# Magic number of the skippable dictionary frame, as defined in "Zstandard Compression for WARC Files 1.0".
DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 << 10


def build_dictionary_frame(dictionary: bytes) -> bytes:
    return (
        DICTIONARY_MAGIC + len(dictionary).to_bytes(4, "little") + dictionary
        if dictionary
        else b""
    )


def format_record(
    fields: Mapping[str, object], content_length: int, payload: bytes
) -> bytes:
    """Serialize an HTTP response as a WARC record, omitting fields whose value is None.

    ``content_length`` is passed separately because a revisit record declares a length but has no payload.
    """
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % content_length
    )
    warc_fields = {**fields, "Content-Type": "application/http; msgtype=response"}
    lines = [
        f"{name}: {value}" for name, value in warc_fields.items() if value is not None
    ]
    warc_header = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(http_header) + len(payload)}"]
    )
    return b"".join(
        [warc_header.encode(), _BLANK_LINE, http_header, payload, _BLANK_LINE]
    )


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the ``Name: value`` lines of a WARC or HTTP header into a dict keyed by lowercase name."""
    lines = (
        line.partition(":") for line in header.decode(errors="replace").split("\r\n")
    )
    return {name.lower(): value.strip(" \t") for name, colon, value in lines if colon}


def read_records(
    archive: BinaryIO,
) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Yield each record's WARC fields, HTTP fields and payload. Raise an error if the archive is corrupt."""
    buffer = b""
    for frame in _read_frames(archive):
        buffer += frame
        warc_header, _, body = buffer.partition(_BLANK_LINE)
        fields = parse_fields(warc_header)
        content_length = int(fields.get("content-length", 0))
        # Other writers may split a record across multiple frames.
        if len(body) < content_length + len(_BLANK_LINE):
            continue
        if not warc_header.startswith(b"WARC/") or body[content_length:] != _BLANK_LINE:
            raise ValueError(f"damaged WARC record {fields.get('warc-record-id', '')}")
        http_header = b""
        payload = body[:content_length]
        buffer = b""
        if fields.get("content-type", "").startswith("application/http"):
            http_header, _, payload = payload.partition(_BLANK_LINE)
        yield fields, parse_fields(http_header), payload
    if buffer:
        raise ValueError("the archive ends inside a record")


def _read_frames(archive: BinaryIO) -> Iterator[bytes]:
    """Yield the decompressed content of each data frame, using the archive's dictionary if present."""
    dictionary, buffer = None, archive.read(4)
    if buffer == DICTIONARY_MAGIC:
        dict_data = archive.read(int.from_bytes(archive.read(4), "little"))
        buffer = b""
        is_compressed = dict_data.startswith(zstandard.FRAME_HEADER)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(dict_data) if is_compressed else dict_data
        )
    decompressor = zstandard.ZstdDecompressor(dictionary)
    while buffer := buffer or archive.read(_READ_BYTES):
        frame_decoder = decompressor.decompressobj()
        chunks = [frame_decoder.decompress(buffer)]
        while not frame_decoder.eof:
            if not (buffer := archive.read(_READ_BYTES)):
                raise ValueError("the archive ends inside a frame")
            chunks.append(frame_decoder.decompress(buffer))
        buffer = frame_decoder.unused_data
        yield b"".join(chunks)
