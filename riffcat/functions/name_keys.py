"""Keys under which differently written names are the same."""

from __future__ import annotations

import unicodedata


def plain_key(text: str) -> str:
    """``text`` in upper case, without accents, surrounding white space or a leading article."""
    letters = unicodedata.normalize("NFD", text.upper())
    return "".join(c for c in letters if unicodedata.category(c) != "Mn").strip().removeprefix("THE ")
