"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import documents, invented_texts, plain
from zipledger.llm import spelling_variants as spelling
from zipledger.llm.count_trie import CountTrie, one_edit_apart

LETTERS = "abcdefghijklmnopqrstuvwxyzéÀß÷"


def edits(word: str) -> set[str]:
    """All words one edit away, over the letters of these tests."""
    cuts = [(word[:at], word[at:]) for at in range(len(word) + 1)]
    found = {left + right[1:] for left, right in cuts if right}
    found |= {left + letter + right for left, right in cuts for letter in LETTERS}
    found |= {left + letter + right[1:] for left, right in cuts if right for letter in LETTERS}
    return found - {word}


def misspelled_texts(seed: int) -> list[str | None]:
    """Invented words in random spellings, some of them rare and some frequent."""
    chosen = random.Random(seed)
    words = ["".join(chosen.choice(LETTERS[:12]) for _ in range(chosen.randrange(4, 11))) for _ in range(120)]
    for _ in range(3):
        words += [chosen.choice(sorted(edits(word))) for word in chosen.sample(words, 100)]
    weights = [chosen.choice([1, 4, 20, 100, 500]) for _ in words]
    drawn = chosen.choices(words, weights, k=60_000)
    texts = [" ".join(word.upper() if at % 9 == 0 else word for at, word in enumerate(drawn[i::40])) for i in range(40)]
    return texts + invented_texts(seed, 5) + ["x" * 5000] * 6 + ["x" * 4999] * 5


def expected(texts: list[str | None]) -> dict[str, tuple]:
    lower = str.maketrans({chr(upper): chr(upper + 32) for upper in range(65, 91)})
    uses = Counter(word for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", plain(text).translate(lower)))
    words = {word: n for word, n in uses.items() if len(word) >= 6 and n >= 5}
    near = {
        word: sorted((other for other in words if one_edit_apart(word, other)), key=lambda other: (-words[other], other))
        for word in words
    }
    form = {word: own[0] if own and words[own[0]] >= 5 * words[word] else None for word, own in near.items()}
    result = {}
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        result[word] = (form[word], root, n, len(near[word]), words.get(form[word]))
    return result


@pytest.mark.parametrize("most_together", [50_000, 3])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, most_together):
    monkeypatch.setattr(spelling, "MOST_TOGETHER", most_together)
    texts = misspelled_texts(2)
    found = {row["word"]: tuple(row)[1:] for row in spelling.spelling_variants(documents(spark, texts)).collect()}
    assert found == expected(texts)
    assert any(form and root != form for form, root, *_ in found.values())


def test_one_edit():
    word = "pâtisserie"
    assert all(one_edit_apart(word, other) and one_edit_apart(other, word) for other in edits(word))
    two_away = set().union(*(edits(other) for other in edits("abc"))) - edits("abc")
    assert not any(one_edit_apart("abc", other) for other in two_away)


def test_trie_finds_every_pair_once():
    words = {"".join(random.Random(at).choices("abcdn", k=at % 4 + 1)) for at in range(400)} | {"n" * 40, "n" * 41}
    trie = CountTrie(words)
    found = [tuple(sorted((word, other))) for word in words for other in trie.near(word)]
    assert sorted(found) == sorted({tuple(sorted((word, other))) for word in words for other in edits(word) & words})


def test_no_words(spark):
    assert spelling.spelling_variants(documents(spark, [])).count() == 0
    assert spelling.spelling_variants(documents(spark, [None, "", "a b c"])).count() == 0
