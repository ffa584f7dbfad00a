"""Token ids of whole texts from the remembered ids of their words."""

from __future__ import annotations

import re
from collections.abc import Callable

from zipledger.llm.word_parts import SPACED_WORDS

# Words remembered by one Python worker before it starts afresh.
MOST_REMEMBERED = 400_000


class WordIds(dict):
    """Ids of words with the white space before them, as packed bytes.

    ``encode_word`` is asked once for each word.  Strings of ``special``
    tokens inside a text become their packed id, as tokenizers do by default.
    """

    def __init__(self, encode_word: Callable[[str], bytes], special: dict[str, bytes]):
        super().__init__()
        self.encode_word = encode_word
        self.special = special
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")

    def __missing__(self, word: str) -> bytes:
        ids = self.encode_word(word)
        if len(word) <= 64:
            if len(self) >= MOST_REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not any(token in text for token in self.special):
            return b"".join(map(self.__getitem__, SPACED_WORDS.findall(text)))
        return b"".join(
            self.special[part] if part in self.special else b"".join(map(self.__getitem__, SPACED_WORDS.findall(part)))
            for part in self.cut.split(text)
        )
