"""Pre-tokenisation without regular expressions: code points become symbols, and an automaton over the symbols
marks where pieces start.

Each symbol is a function from the automaton's state before a character to its state after it. Such functions
compose associatively and only a few different ones can arise, so a prefix scan over small integers with a
composition table gives the state before every character of a whole batch of texts at once.
"""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np
import tiktoken

# Classes of code points. END stands between two texts of a batch.
LETTER, NUMBER, SPACE, OTHER_SPACE, OTHER, END = range(6)
END_OF_TEXT = sys.maxunicode + 1

# Symbols beyond the classes: an apostrophe that could open a contraction of two or of three characters, and
# white space that is the last before a visible character.
SHORT_CONTRACTION, LONG_CONTRACTION, LAST_SPACE, LAST_OTHER_SPACE = range(6, 10)
SYMBOLS = 10


def _matching(pattern: str) -> np.ndarray:
    """All code points that match a class pattern of the tokenizers' regular expressions."""
    every = np.r_[0:0xD800, 0xE000:END_OF_TEXT].astype("<u4").tobytes().decode("utf-32-le")
    single_bytes = {bytes([b]): b for b in range(256)}
    matcher = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
    matched = matcher.decode_bytes(matcher.encode_ordinary(every))  # what doesn't match is left out
    return np.frombuffer(matched.decode().encode("utf-32-le"), "<u4")


@lru_cache(maxsize=1)
def code_point_classes() -> np.ndarray:
    """The class of every code point, and END at the place after the last one.

    The classes come from the tokenizer library, whose version of Unicode may know more characters than Python's.
    """
    classes = np.full(END_OF_TEXT + 1, OTHER, np.uint8)
    for pattern, number in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", OTHER_SPACE)):
        classes[_matching(pattern)] = number
    classes[0x20] = SPACE
    classes[END_OF_TEXT] = END
    return classes


class TransitionScan:
    """States of an automaton before each symbol of a sequence, by a prefix scan over transition functions.

    `table[state, symbol]` is the next state. The automaton starts in `initial`.
    """

    def __init__(self, table: np.ndarray, initial: int):
        columns = [tuple(int(x) for x in column) for column in table.T]
        known = list(dict.fromkeys([tuple(range(len(table))), *columns]))
        index = {f: i for i, f in enumerate(known)}
        for f in known:  # grows while it is read, until the set is closed under composition
            for g in columns:
                if (both := tuple(g[x] for x in f)) not in index:
                    index[both] = len(known)
                    known.append(both)
        if len(known) > 256:
            raise ValueError(f"{len(known)} different transition functions; at most 256 fit the composition table")
        self.identity = 0
        self.of_symbol = np.array([index[f] for f in columns], np.uint8)
        self.compose = np.zeros((256, 256), np.uint8)
        for i, f in enumerate(known):
            for j, g in enumerate(known):
                self.compose[i, j] = index[tuple(g[x] for x in f)]
        self.compose = self.compose.ravel()
        self.state_after = [f[initial] for f in known]

    def _then(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.compose.take((first.astype(np.uint16) << 8) | second)

    def _scan(self, x: np.ndarray) -> np.ndarray:
        if len(x) < 2:
            return x
        even = len(x) // 2 * 2
        halves = self._scan(self._then(x[0:even:2], x[1:even:2]))
        out = np.empty_like(x)
        out[1:even:2] = halves
        out[0] = x[0]
        out[2::2] = self._then(halves[: len(x[2::2])], x[2::2])
        return out

    def functions_before(self, symbols: np.ndarray) -> np.ndarray:
        """For each symbol, the number of the function that all symbols before it make together."""
        after = self._scan(self.of_symbol.take(symbols))
        return np.concatenate([np.array([self.identity], np.uint8), after[:-1]])


class Splitter:
    """Cuts texts into pieces as an automaton over symbols says. `starts[state, symbol]`: a piece starts here."""

    def __init__(self, next_state: np.ndarray, starts: np.ndarray, initial: int):
        self.scan = TransitionScan(next_state, initial)
        self.starts = np.zeros((256, 16), bool)
        self.starts[: len(self.scan.state_after), :SYMBOLS] = starts[self.scan.state_after]
        self.starts = self.starts.ravel()

    def split(self, texts: list[str]) -> tuple[list[bytes], np.ndarray]:
        """The pieces of all texts in order, in UTF-8, and the number of pieces up to the end of each text.

        Each text is followed by one piece of its own, a NUL that isn't part of it.
        """
        joined = "\0".join(texts) + "\0"
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        points[ends] = END_OF_TEXT
        symbols = _symbols(points)
        before = self.scan.functions_before(symbols)
        at = np.flatnonzero(self.starts.take((before.astype(np.uint16) << 4) | symbols))
        raw = np.frombuffer(joined.encode("utf-8", "surrogatepass"), np.uint8)
        places = at if len(raw) == len(points) else np.flatnonzero((raw & 0xC0) != 0x80)[at]
        # The byte 0xFF never occurs in UTF-8, so it can mark the cuts.
        return np.insert(raw, places, 0xFF).tobytes().split(b"\xff")[1:], np.searchsorted(at, ends)


def _symbols(points: np.ndarray) -> np.ndarray:
    symbols = code_point_classes().take(points)
    blank = (symbols == SPACE) | (symbols == OTHER_SPACE)
    last = np.zeros(len(points), bool)
    last[:-1] = blank[:-1] & ~blank[1:] & (symbols[1:] != END)
    quotes = np.flatnonzero(points[:-1] == ord("'"))
    following = np.append(points, [END_OF_TEXT, END_OF_TEXT])
    one, two = following[quotes + 1], following[quotes + 2]
    symbols += last.view(np.uint8) * np.uint8(LAST_SPACE - SPACE)
    symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_CONTRACTION
    long = np.zeros(len(quotes), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    symbols[quotes[long]] = LONG_CONTRACTION
    return symbols


def _automaton(rules: dict[int, tuple[dict[int, int], int]], states: int) -> tuple[np.ndarray, np.ndarray]:
    """Tables from rules: for each symbol, the states in which it continues a piece (with the next state), and the
    next state where it starts one."""
    table, starts = np.zeros((states, SYMBOLS), np.uint8), np.ones((states, SYMBOLS), np.uint8)
    for symbol, (continues, opens) in rules.items():
        table[:, symbol] = opens
        for state, then in continues.items():
            table[state, symbol], starts[state, symbol] = then, 0
    return table, starts


# States: a closed piece, open runs of one class, a space that joins what follows, and contractions lacking one or
# two more letters.
CLOSED, LETTERS, NUMBERS, OTHERS, BLANKS, JOINING, LACKS_ONE, LACKS_TWO = range(8)


@lru_cache(maxsize=1)
def space_joining_splitter() -> Splitter:
    """Pieces of byte-level vocabularies: contractions, and runs of letters, numbers or signs with a space before
    them; white space otherwise stays together but for the last before a visible character."""
    rest_of_contraction = {LACKS_ONE: CLOSED, LACKS_TWO: LACKS_ONE}
    table, starts = _automaton(
        {
            LETTER: ({LETTERS: LETTERS, JOINING: LETTERS, **rest_of_contraction}, LETTERS),
            NUMBER: ({NUMBERS: NUMBERS, JOINING: NUMBERS}, NUMBERS),
            OTHER: ({OTHERS: OTHERS, JOINING: OTHERS}, OTHERS),
            SHORT_CONTRACTION: ({OTHERS: OTHERS, JOINING: OTHERS}, LACKS_ONE),
            LONG_CONTRACTION: ({OTHERS: OTHERS, JOINING: OTHERS}, LACKS_TWO),
            SPACE: ({BLANKS: BLANKS}, BLANKS),
            OTHER_SPACE: ({BLANKS: BLANKS}, BLANKS),
            LAST_SPACE: ({}, JOINING),
            LAST_OTHER_SPACE: ({}, CLOSED),
            END: ({}, CLOSED),
        },
        8,
    )
    return Splitter(table, starts, CLOSED)


@lru_cache(maxsize=1)
def word_splitter() -> Splitter:
    """Pieces of word vocabularies: contractions, runs of letters, single numbers, runs of signs. Runs of white
    space come as pieces too; the caller drops them."""
    rest_of_contraction = {LACKS_ONE: CLOSED, LACKS_TWO: LACKS_ONE}
    blank = ({BLANKS: BLANKS}, BLANKS)
    table, starts = _automaton(
        {
            LETTER: ({LETTERS: LETTERS, **rest_of_contraction}, LETTERS),
            NUMBER: ({}, CLOSED),
            OTHER: ({OTHERS: OTHERS}, OTHERS),
            SHORT_CONTRACTION: ({OTHERS: OTHERS}, LACKS_ONE),
            LONG_CONTRACTION: ({OTHERS: OTHERS}, LACKS_TWO),
            **dict.fromkeys((SPACE, OTHER_SPACE, LAST_SPACE, LAST_OTHER_SPACE), blank),
            END: ({}, CLOSED),
        },
        8,
    )
    return Splitter(table, starts, CLOSED)


def text_batches(texts: list[str], most_chars: int = 400_000):
    """Ranges of texts that hold about `most_chars` together, or one longer text: (first, one past the last)."""
    first, chars = 0, 0
    for i, text in enumerate(texts):
        if chars and chars + len(text) > most_chars:
            yield first, i
            first, chars = i, 0
        chars += len(text)
    if first < len(texts):
        yield first, len(texts)
