"""Reading the vocabulary files of public byte-level tokenizers."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import tiktoken

from zipledger.llm.word_parts import WORD_PARTS

BYTE_VOCABULARY = "byte_bpe_50k.json"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Visible Latin-1 characters stand for themselves, all other bytes for the
    characters from U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + at): byte for at, byte in enumerate(hidden)}


@dataclass
class ByteVocabulary:
    """Ids of tokens as bytes, in the order in which they merge, and of special strings."""

    ids: dict[bytes, int]
    special: dict[str, int]


def exact_merging(vocabulary: ByteVocabulary) -> Callable[[str], bytes]:
    """A function that merges any string exactly and packs its ids."""
    encoding = tiktoken.Encoding("bytes", pat_str=WORD_PARTS, mergeable_ranks=vocabulary.ids, special_tokens={})
    return lambda text: np.array(encoding.encode_ordinary(text), "<u4").tobytes()


def packed_special(vocabulary: ByteVocabulary) -> dict[str, bytes]:
    return {token: np.array(number, "<u4").tobytes() for token, number in vocabulary.special.items()}


def read_byte_vocabulary(content: bytes | str) -> ByteVocabulary:
    described = json.loads(content)
    symbols = byte_symbols()

    def as_bytes(token: str) -> bytes:
        return bytes(symbols[character] for character in token)

    special = {token["content"]: token["id"] for token in described["added_tokens"]}
    return ByteVocabulary(
        ids={as_bytes(token): number for token, number in described["model"]["vocab"].items() if token not in special},
        special=special,
    )
