"""Splitting texts into lower-case words, as UTF-8 bytes.  Only A-Z are lowered."""

LOWER = bytes(b + 32 if ord("A") <= b <= ord("Z") else b for b in range(256))
ALPHANUMERIC = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER)


def spaced_words(text: str) -> list[bytes]:
    """Words parted by ASCII white space."""
    return text.encode().translate(LOWER).split()


def alphanumeric_words(text: str) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII."""
    return text.encode().translate(ALPHANUMERIC).split()
