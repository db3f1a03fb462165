"""Benchmark items found in documents even when a few characters were changed.

An item that occurs with at most k edits keeps at least one of k + 1 pieces
unchanged. One automaton finds all pieces of all items in a single pass over a
document; around each hit, Myers' bit-parallel algorithm measures the distance.
Short items are one piece: they count where they occur word for word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property
from itertools import islice

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilnworks.llm.common import per_batch

NOT_WORDS = re.compile(r"[\W_]+")


def plain(text: str) -> str:
    """Lower-cased words with single spaces around them."""
    return f" {NOT_WORDS.sub(' ', text.lower()).strip()} "


def letter_masks(pattern: str) -> dict[str, int]:
    """For every character, the places of ``pattern`` where it stands, as bits."""
    masks: dict[str, int] = {}
    for place, letter in enumerate(pattern):
        masks[letter] = masks.get(letter, 0) | 1 << place
    return masks


def least_distance(masks: dict[str, int], size: int, text: str) -> int:
    """The fewest edits between a pattern of ``size`` characters and any part of ``text``."""
    ones, last = (1 << size) - 1, 1 << size - 1
    rises, falls, distance, least = ones, 0, size, size
    for letter in text:
        equal = masks.get(letter, 0)
        steps = (((equal & rises) + rises) ^ rises) | equal
        up = falls | ~(steps | rises) & ones
        down = rises & steps
        distance += bool(up & last) - bool(down & last)
        least = min(least, distance)
        up, down = up << 1 & ones, down << 1 & ones
        equal |= falls
        rises = down | ~(equal | up) & ones
        falls = up & equal
    return least


class ItemIndex:
    """The items of one block and the automaton of their pieces."""

    def __init__(self, items: list[tuple[int, str]], error_percent: int, min_chars: int):
        texts = ((item_id, plain(text)) for item_id, text in items)
        self.items = [(i, text, len(text) * error_percent // 100 if len(text) >= min_chars else 0)
                      for i, text in texts if text.strip()]

    @cached_property
    def pieces(self) -> ahocorasick.Automaton:
        """Every piece, with the number of its items and where it ends in them."""
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                places.setdefault(text[start:end], []).append((number, end))
        automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            automaton.add_word(piece, found)
        automaton.make_automaton()
        return automaton

    @cached_property
    def masks(self) -> list[dict[str, int]]:
        return [letter_masks(text) for _, text, _ in self.items]

    def find(self, text: bytes | None) -> list[dict]:
        """The items that occur in a text, with the distance of the place most like them."""
        if not text or not self.items:
            return []
        words, found, tried = plain(text.decode("utf-8", "replace")), {}, {}
        for end, places in self.pieces.iter(words):
            for number, offset in places:
                item_id, item, budget = self.items[number]
                start = end + 1 - offset
                least = found[number]["distance"] if number in found else budget + 1
                if not least or start == tried.get(number):
                    continue
                tried[number] = start
                window = words[max(0, start - budget):start + len(item) + budget]
                distance = least_distance(self.masks[number], len(item), window)
                if distance < least:
                    found[number] = {"item_id": item_id, "distance": distance}
        return list(found.values())

    def release(self) -> None:
        """Free the automaton and the masks; the next search builds them again."""
        for built in ("pieces", "masks"):
            vars(self).pop(built, None)


def item_blocks(items: DataFrame, block: int) -> Iterator[list[tuple[int, str]]]:
    rows = ((row["item_id"], row["text"]) for row in
            items.select("item_id", "text").dropna(subset=["text"]).toLocalIterator())
    while part := list(islice(rows, block)):
        yield part


def leaked_items(text: Column | str, items: DataFrame, error_percent: int = 5,
                 min_chars: int = 40, block: int = 20_000) -> Column:
    """The items of ``items`` (``item_id, text``) that a text column contains.

    An array of structs ``item_id, distance``, empty for null and clean texts. Case,
    punctuation and white space don't count; up to ``error_percent`` edits for each
    hundred characters of the item are allowed, and none in items shorter than
    ``min_chars``, which must stand there as whole words. ``distance`` is the smallest over
    all places. Null items and items without a word are left out. A batch of texts is
    searched for one block of ``block`` items after another, so a worker holds one automaton
    at a time, however many items there are.
    """
    indexes = [ItemIndex(part, error_percent, min_chars) for part in item_blocks(items, block)]

    def search(texts: list[bytes | None]) -> list[tuple]:
        found: list[list[dict]] = [[] for _ in texts]
        for index in indexes:
            for leaks, text in zip(found, texts):
                leaks += index.find(text)
            if len(indexes) > 1:
                index.release()
        return [(leaks,) for leaks in found]

    return per_batch(search, "items array<struct<item_id: long, distance: int>>")(text)["items"]
