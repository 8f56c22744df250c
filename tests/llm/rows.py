"""Small documents that the tests build; all text is made up."""

from __future__ import annotations

import random

WORDS = "the of and river stone lamp über café 東京 paper cloud seven wind north glass tin oak bell fox mill".split()


def prose(rng: random.Random, words: int) -> str:
    return " ".join(f"{rng.choice(WORDS)}{rng.choice(['', 's', 'ed', 'er', '.', ','])}" for _ in range(words))


def edited(rng: random.Random, text: str, edits: int) -> str:
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


#: Texts that break naive code: missing, empty, blank, one letter, one word often, no space, control bytes.
ODD_TEXTS = [None, "", " \n\t ", "a", "A", "word " * 700, "x" * 5000, "one two", "One  two\n", "\x00\x0b.\x0c", "é" * 300, "🙂 🙂 🙂"]
