"""Token ids of whole texts from a tokenizer file, with each distinct word tokenized once.

Byte-pair merging costs microseconds a word, and words recur. Tokenizers that drop white space give
a text the ids of its words in order, so the ids of a word are kept and looked up from then on. Where
the tokenizer also ignores case and parts words from punctuation, ``Word,`` is looked up as ``word``
and ``,``. Other tokenizers get whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

#: Words that a process remembers; then it starts anew.
REMEMBERED = 1 << 20
#: Characters of text that are handled together, and words that are tokenized together.
GROUP_CHARACTERS, GROUP_WORDS = 1 << 20, 1000

#: Latin letters, without combining marks.
_LATIN = "".join(c for c in map(chr, range(0x61, 0x180)) if c.isalpha())
#: A comma or full stop that ends a word. The word's last letter is one of a-z, a digit, or U+00C0 to
#: U+00FF in UTF-8 without the signs for multiplication and division.
_WORD_END = re.compile(rb"[,.](?:(?<=[a-z0-9][,.])|(?<=\xC3[\x80-\x96\x98-\xB6\xB8-\xBF][,.]))(?=[\x20\x09-\x0D])")


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __init__(self) -> None:
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class WordTokens:
    """Token ids of texts by one tokenizer, given as the text of its JSON file."""

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.type = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        special = [(i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special]
        self.between = special[0] if special else None
        joined = lambda *parts: list(chain.from_iterable(map(self._ids, parts)))
        self.by_word = bool(special) and joined("a b") == joined("a", "b")
        self.by_part = joined("Ab1é., x") == joined("ab1é", ".,", "x")
        self.letters = self._letters() if self.by_part else {}
        self.latin = re.compile(f"[{''.join(map(chr, self.letters))}]+") if self.letters else None
        self._forget()

    def _letters(self) -> dict[int, str]:
        """How Latin letters reach the merging step, which alone gives the ids of words made up of them."""
        normalize = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        found = {}
        for letter in _LATIN:
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(normalize(f"a{letter}a"))
            if len(pieces) == 1 and pieces[0][0][0] == pieces[0][0][-1] == "a":
                found[ord(letter)] = pieces[0][0][1:-1]
        return found

    def _forget(self) -> None:
        self.numbers, self.ids, self.ends = _Numbers(), np.zeros(0, self.type), np.zeros(1, np.int64)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _together(self, words: list[str]) -> list[list[int]]:
        """Ids of each word, tokenized as one text with a special token between them."""
        token, mark = self.between
        found: list[list[int]] = [[]]
        for i in self._ids(mark.join(words)):
            if i == token:
                found.append([])
            else:
                found[-1].append(i)
        # A word can hold the special token itself.
        return found if len(found) == len(words) else [self._ids(word) for word in words]

    def _learn(self) -> None:
        """Tokenizes the new words."""
        new, self.numbers.new = self.numbers.new, []
        merge, found, rest = self.tokenizer.model.tokenize, {}, []
        for word in new:
            text = word.decode()
            if self.latin and self.latin.fullmatch(text):
                found[word] = [token.id for token in merge(text.translate(self.letters))]
            else:
                rest.append(word)
        for i in range(0, len(rest), GROUP_WORDS):
            group = rest[i : i + GROUP_WORDS]
            found.update(zip(group, self._together([word.decode() for word in group]), strict=True))
        ids = [found[word] for word in new]
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(ids), self.type))
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(i) for i in ids]))

    def _words(self, text: str) -> list[bytes]:
        data = text.encode()
        if self.by_part:
            data = _WORD_END.sub(rb" \g<0>", data.lower())
        return data.split()  # bytes split and change case in ASCII only

    def _group(self, texts: list[str]) -> Iterator[np.ndarray]:
        if len(self.numbers) > REMEMBERED:
            self._forget()
        words = [self._words(text) for text in texts]
        numbers = np.array([self.numbers[word] for own in words for word in own], np.int64)
        if self.numbers.new:
            self._learn()
        starts = self.ends[numbers]
        lengths = self.ends[numbers + 1] - starts
        after = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(after[-1]) + np.repeat(starts - after[:-1], lengths)]
        bounds = after[np.cumsum([0, *map(len, words)])].tolist()
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield ids[a:b]

    def texts(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text; null texts count as empty."""
        group, held = [], 0
        for text in texts:
            if not self.by_word:
                yield np.array(self._ids(text or ""), self.type)
                continue
            group.append(text or "")
            held += len(group[-1])
            if held >= GROUP_CHARACTERS:
                yield from self._group(group)
                group, held = [], 0
        if group:
            yield from self._group(group)


@lru_cache(maxsize=1)
def word_tokens(tokenizer: str) -> WordTokens:
    """The tokenizer of this process, with the words that it remembers from earlier tasks."""
    return WordTokens(tokenizer)
