"""How many tokens a text has, by a finite-state transducer compiled from the tokenizer's pieces.

Byte-pair encoding settles on one split of a text, and any two neighbours of that split are also the split of just the
two.  The last piece of every prefix therefore follows from the last pieces of slightly shorter prefixes.  A state holds
these for the prefixes from which a piece may still reach past the end read so far, so there are finitely many states,
and a transition is annotated with the number of tokens it adds (or takes back, when a longer piece replaces several).
States are made when a text first needs them.

Texts are cut into chunks that run side by side, one character each at a time.  A chunk that starts a word always begins
in the same state.  Any other chunk maps each state it may begin in to the state it ends in and a number of tokens;
these maps are composed in a prefix scan that doubles its reach in every step.
"""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Characters of a chunk.
CHUNK = 256
#: UTF-8 bytes counted at once; longer texts go on from the state that the bytes before them end in.
BLOCK_BYTES = 2 << 20
#: A transducer with more transitions than this starts anew before the next block.
MOST_TRANSITIONS = 1_000_000

SPACE = "▁"
_START = ("", (None,), (0,))


class CountTransducer:
    """Counts tokens of texts under a byte-pair vocabulary.

    ``scores`` gives the priority at which each piece is merged, highest first and leftmost among equals.  A character
    that is no piece counts as its UTF-8 bytes.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.pairs = {p[i : i + 2] for p in scores for i in range(len(p) - 1)}
        self.prefixes = {p[:i] for p in scores for i in range(1, len(p))}
        self.words_apart = not any(SPACE in p.lstrip(SPACE) for p in scores)
        self.symbols = np.zeros(0x110000, np.int32)
        alphabet = {c for p in scores for c in p}
        self.characters = []
        # Characters outside all pieces differ only in their number of bytes, so one stands for all of each length.
        for low, high in ((0, 0x80), (0x80, 0x800), (0x800, 0xD800), (0x10000, 0x110000)):
            self.symbols[low:] = len(self.characters)
            self.characters.append(next((chr(c) for c in range(low, high) if chr(c) not in alphabet), ""))
        self.symbols[[ord(c) for c in sorted(alphabet)]] = np.arange(len(alphabet)) + len(self.characters)
        self.characters += sorted(alphabet)
        self.symbols[ord(" ")] = self.symbols[ord(SPACE)]
        self._clear()

    def _clear(self) -> None:
        self.states = [_START]
        self.numbers = {_START: 0}
        self.n_transitions = 0
        self._resize(1 << 16)

    def _resize(self, slots: int) -> None:
        self.keys, self.targets, self.added = np.full(slots, -1, np.int64), np.zeros(slots, np.int32), np.zeros(slots, np.int32)

    # The transducer, one transition at a time

    def split(self, text: str) -> list[str]:
        """The pieces of a short text, by merging neighbours in order of priority."""
        parts = list(text)
        while True:
            joined = [(self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not joined:
                return parts
            at = -max(joined)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _may_follow(self, before: str | None, piece: str) -> bool:
        """Whether the split of ``before`` and ``piece`` together is just these two; with None, whether ``piece`` stays whole."""
        return self.split((before or "") + piece) == ([before, piece] if before else [piece])

    def _transition(self, state: int, symbol: int) -> tuple[int, int]:
        """The next state and the number of tokens added."""
        (tail, last, counts), character = self.states[state], self.characters[symbol]
        if tail and tail[-1] + character not in self.pairs:
            tail, last, counts = _START
        text = tail + character
        for start in range(len(text)):
            piece = text[start:]
            if (piece in self.scores or len(piece) == 1) and self._may_follow(last[start], piece):
                break
        count = counts[start] + (1 if piece in self.scores else len(piece.encode()))
        kept = next((i for i in range(len(text)) if text[i:] in self.prefixes), len(text))
        if kept == len(text):
            return 0, count
        new = (text[kept:], (*last[kept:], sys.intern(piece)), (*(n - count for n in counts[kept:]), 0))
        if new not in self.numbers:
            self.numbers[new] = len(self.states)
            self.states.append(new)
        return self.numbers[new], count

    # Many transitions at a time, by a hash table of those known

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or the free one where it belongs."""
        mask = len(self.keys) - 1
        slots = (keys * 0x9E3779B97F4A7C1 >> 20) & mask
        away = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != -1))
        while len(away):
            slots[away] = (slots[away] + 1) & mask
            there = self.keys[slots[away]]
            away = away[(there != keys[away]) & (there != -1)]
        return slots

    def _learn(self, keys: np.ndarray) -> None:
        found = [self._transition(*divmod(key, len(self.characters))) for key in keys.tolist()]
        self.n_transitions += len(keys)
        new = keys, *(np.array(part, np.int32) for part in zip(*found))
        if 2 * self.n_transitions > len(self.keys):
            old = self.keys >= 0
            new = tuple(np.concatenate(both) for both in zip((self.keys[old], self.targets[old], self.added[old]), new))
            self._resize(4 * len(self.keys))
        keys, targets, added = new
        while len(keys):
            slots = self._slots(keys)
            _, first = np.unique(slots, return_index=True)  # of keys that want the same slot, one gets it
            self.keys[slots[first]], self.targets[slots[first]], self.added[slots[first]] = keys[first], targets[first], added[first]
            left = np.ones(len(keys), bool)
            left[first] = False
            keys, targets, added = keys[left], targets[left], added[left]

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = states.astype(np.int64) * len(self.characters) + symbols
        slots = self._slots(keys)
        unknown = self.keys[slots] != keys
        if unknown.any():
            self._learn(np.unique(keys[unknown]))
            slots = self._slots(keys)
        return self.targets[slots], self.added[slots]

    def _run(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The state in which each chunk ends and its number of tokens, all chunks side by side."""
        order = np.argsort(-lengths, kind="stable")
        starts, falling, states = starts[order], -lengths[order], entries[order].astype(np.int32)
        counts = np.zeros(len(order), np.int64)
        for step in range(-int(falling[0]) if len(order) else 0):
            live = int(np.searchsorted(falling, -step))
            states[:live], added = self._advance(states[:live], symbols[starts[:live] + step])
            counts[:live] += added
        back = np.argsort(order)
        return states[back], counts[back]

    # Chunk maps and their composition

    def count(self, codes: np.ndarray, ends: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The state in which each text ends and its number of tokens.

        ``codes`` holds the code points of all texts in a row, ``ends`` where each text ends, and ``entries`` the state
        in which each begins.
        """
        symbols = self.symbols[codes]
        begins = np.concatenate(([0], ends[:-1]))
        chunks_of = np.maximum(1, -(-(ends - begins) // CHUNK))
        text = np.repeat(np.arange(len(ends)), chunks_of)
        first = np.cumsum(chunks_of) - chunks_of
        starts = begins[text] + CHUNK * (np.arange(len(text)) - first[text])
        opening = np.zeros(len(text), bool)
        opening[first] = True
        known = opening.copy()
        if self.words_apart:
            # Chunks move their start to the next word, if it is near enough.
            space = symbols == self.symbols[ord(SPACE)]
            words = np.append(np.flatnonzero(space[1:] & ~space[:-1]) + 1, len(symbols) + CHUNK)
            word = words[np.searchsorted(words, starts)]
            moved = ~opening & (word < np.minimum(starts + CHUNK, ends[text]))
            starts[moved] = word[moved]
            known |= moved
        lengths = np.append(starts[1:], len(symbols)) - starts

        # A map's rows: chunk, state it begins in, state it ends in, tokens.
        chunk = np.arange(len(text))
        entry = np.where(opening, entries[text], 0)
        leave, tokens = self._run(symbols, starts, lengths, entry)
        goes_on = np.append(~known[1:], False)  # the next chunk's first state is this one's last
        width = 1 << 31
        while True:
            have = chunk * width + entry
            wanted = np.unique(((chunk + 1) * width + leave)[goes_on[chunk]])
            wanted = np.setdiff1d(wanted, have, assume_unique=True)
            if not len(wanted):
                break
            more, begin = np.divmod(wanted, width)
            end, n = self._run(symbols, starts[more], lengths[more], begin)
            chunk, entry, leave, tokens = (np.concatenate(both) for both in zip((chunk, entry, leave, tokens), (more, begin, end, n)))

        # Compose each map with what comes after it; the last row stands for the end of a text.
        rank = np.argsort(have)
        last = np.append(opening[1:], True)[chunk]
        after = (chunk + 1) * width + np.where(goes_on[chunk], leave, 0)
        step = np.append(np.where(last, len(chunk), rank[np.minimum(np.searchsorted(have, after, sorter=rank), len(rank) - 1)]), len(chunk))
        tokens, leave = np.append(tokens, 0), np.append(leave, -1)
        while (step < len(chunk)).any():
            tokens = tokens + tokens[step]
            leave = np.where(leave[step] >= 0, leave[step], leave)
            step = step[step]
        return leave[first], tokens[first]

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text, a space standing before all texts that are not empty."""
        if self.n_transitions > MOST_TRANSITIONS:
            self._clear()
        opened, n_opening = self._advance(np.zeros(1, np.int32), self.symbols[[ord(SPACE)]])
        offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        totals = np.where(np.diff(offsets) > 0, n_opening[0], 0)
        at, done = 0, 0  # the text and the byte to go on from
        entry = opened[0]
        while at < len(texts):
            # As many whole texts as fit, or the next part of a longer one.
            upto = max(at + 1, int(np.searchsorted(offsets, done + BLOCK_BYTES, "right")) - 1)
            end = min(int(offsets[upto]), done + BLOCK_BYTES)
            while end < offsets[upto] and data[end] & 0xC0 == 0x80:
                end -= 1
            part = data[done:end]
            characters = np.concatenate(([0], np.cumsum(part & 0xC0 != 0x80, dtype=np.int64)))
            codes = np.frombuffer(part.tobytes().decode().encode("utf-32-le"), "<u4")
            entries = np.full(upto - at, opened[0])
            entries[0] = entry
            leave, tokens = self.count(codes, characters[np.minimum(offsets[at + 1 : upto + 1], end) - done], entries)
            totals[at:upto] += tokens
            whole = end == offsets[upto]
            at, done, entry = (upto, end, opened[0]) if whole else (at, end, leave[0])
        return totals


@lru_cache(maxsize=1)
def _transducer(model: bytes) -> CountTransducer:
    """One transducer for all tasks of a Python worker."""
    return compile_model(model)


def compile_model(model: bytes) -> CountTransducer:
    """The transducer of a SentencePiece byte-pair model that takes texts as they are and falls back to bytes."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    probe = "\x01ﬁ  Å\t "
    if processor.normalize(probe) != SPACE + probe.replace(" ", SPACE) or len(processor.encode("\x01")) != 2:
        raise ValueError("only models without normalisation, with a leading space and with byte fallback can be compiled")
    numbers = range(processor.get_piece_size())
    plain = [i for i in numbers if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i))]
    return CountTransducer({processor.id_to_piece(i): processor.get_score(i) for i in plain})


def token_count(text: Column, model: bytes) -> Column:
    """The number of tokens of whole texts under a SentencePiece model, given as its file's content.

    No begin, end or other special tokens are added, and their strings within a text are ordinary text.  A null or
    empty text has none.  Texts may be of any length.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("bigint")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_transducer(shared.value).count_texts(texts.cast(pa.large_string())), pa.int64())

    return of_batch(F.coalesce(text, F.lit("")))
