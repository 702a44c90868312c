"""Splitting UTF-8 text into words at the speed of the byte-string routines."""

from __future__ import annotations

#: Bytes kept within words once A-Z are lower-cased: digits, a-z and all of UTF-8 beyond ASCII.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def split_words(text: bytes | None) -> list[bytes]:
    """Words of UTF-8 text: runs of digits, letters and characters beyond ASCII, with A-Z lower-cased."""
    return text.translate(_FOLD).split() if text else []
