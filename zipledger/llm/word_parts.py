"""Rules for cutting texts into words that byte-level tokenizers encode on their own."""

from __future__ import annotations

import re

# Characters with Unicode's White_Space property.
WHITE_SPACE = "".join(
    map(
        chr,
        [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000],
    )
)

# White space and the word that follows it.  No token of a byte-level
# tokenizer reaches from a word into the white space after it, so the parts
# can be encoded on their own.
SPACED_WORDS = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")

# Parts within which byte-level tokenizers merge.
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
