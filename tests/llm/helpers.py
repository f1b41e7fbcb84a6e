from __future__ import annotations

import re

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def words_of(text: str | None) -> list[str]:
    """Words as the operators define them, by plain Python."""
    return WORD.findall((text or "").translate(CAPITALS))
