"""Incremental UTF-8 decoding as a state machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

# UTF-8 transition table (RFC 3629). Maps each state to its (min byte, max byte, next state) entries.
_UTF8_TRANSITIONS = {
    "between": (
        (0xC2, 0xDF, "one more"),
        (0xE0, 0xE0, "after E0"),
        (0xED, 0xED, "after ED"),
        (0xE1, 0xEF, "two more"),
        (0xF0, 0xF0, "after F0"),
        (0xF1, 0xF3, "three more"),
        (0xF4, 0xF4, "after F4"),
    ),
    "one more": ((0x80, 0xBF, "between"),),
    "two more": ((0x80, 0xBF, "one more"),),
    "three more": ((0x80, 0xBF, "two more"),),
    "after E0": ((0xA0, 0xBF, "one more"),),
    "after ED": ((0x80, 0x9F, "one more"),),
    "after F0": ((0x90, 0xBF, "two more"),),
    "after F4": ((0x80, 0x8F, "two more"),),
}


def _next_state(state: str, byte: int) -> str | None:
    return next(
        (
            target
            for low, high, target in _UTF8_TRANSITIONS[state]
            if low <= byte <= high
        ),
        None,
    )


def decode_utf8_stream(chunks: Iterable[bytes]) -> Iterator[str]:
    """Decode UTF-8 chunks incrementally, buffering a character split across chunks until it is complete.

    UTF-8 is self-synchronising, so the last three bytes are enough to determine the decoder state.
    Invalid byte sequences are replaced with U+FFFD.
    """
    pending = b""
    for chunk in chunks:
        data = pending + chunk
        state = "between"
        pending_length = 0
        for byte in data[-3:]:
            if state != "between" and (target := _next_state(state, byte)):
                state, pending_length = target, pending_length + 1
            else:
                state = _next_state("between", byte) or "between"
                pending_length = 1
        decodable_length = (
            len(data) if state == "between" else len(data) - pending_length
        )
        pending = data[decodable_length:]
        yield data[:decodable_length].decode(errors="replace")
    if pending:
        yield "\ufffd"
