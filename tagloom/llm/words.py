"""Words of texts in a form that ignores case and punctuation."""

_LETTERS = b"0123456789abcdefghijklmnopqrstuvwxyz"
_NORMALIZED = bytes(
    b if b >= 0x80 or b in _LETTERS else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256)
)


def normalized_words(text: str | None) -> list[bytes]:
    """Words of ASCII digits and letters, lower-cased, and of all other non-ASCII characters."""
    return text.encode().translate(_NORMALIZED).split() if text else []
