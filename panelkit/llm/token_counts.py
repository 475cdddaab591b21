"""Token counts of texts from a compiled finite-state tokenizer, without building the tokens.

The machine reads characters and is deterministic: a state remembers which pieces
may still grow and the piece before each of them, and every transition carries
the number of tokens by which the count of the text read so far changes.  States
and transitions are compiled when a text first needs them and then looked up in a
hash table, so all chunks of many texts advance together, one character a step.

Texts are read in chunks of equal length.  What a chunk does to the machine is a
map from its start state to its end state and count.  Between two characters that
no piece holds side by side every state goes on alike, so a chunk's map is its
few characters before such a place, followed by a known state and count.  Maps
compose: the known state of one chunk starts the open characters of the next, and
chunks without such a place join the open characters of the chunk that follows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.hashed import text_chunks
from panelkit.llm.transducer import BPE, MARK, Transducer

CHUNK = 128
#: States after which the machine is compiled afresh, which bounds a worker's memory.
MOST_STATES = 400_000
#: Fewer strings than this are read one after another instead of side by side.
FEW = 16
MIX = np.uint64(0x9E3779B97F4A7C15)

#: Per piece that may still grow: its length so far, the piece before it, and the count there less the count here.
Open = tuple[int, str, int]


class CountingMachine:
    """Deterministic transducer from characters to token counts for one merge-trained SentencePiece model."""

    def __init__(self, model: bytes):
        self.pairs = Transducer(model)
        if self.pairs.kind != BPE:
            raise ValueError("only merge-trained models are supported")
        pieces = self.pairs.pieces
        if not {c for p in pieces for c in p} <= pieces.keys():
            raise ValueError("every character of a piece must be a piece itself")
        self.growing = {p[:k] for p in pieces for k in range(1, len(p))}
        self.letters = sorted({c for p in pieces if len(p) > 1 for c in p})
        self.alone = len(self.letters)  # class of characters that never share a piece
        self.classes = np.full(0x110000, self.alone, np.uint16)
        self.classes[[ord(c) for c in self.letters]] = np.arange(self.alone)
        sizes = np.repeat(np.array([1, 2, 3, 4], np.int8), [0x80, 0x780, 0xF800, 0x100000])
        self.tokens_alone = sizes if self.pairs.bytes else np.ones(0x110000, np.int8)
        self.tokens_alone[[ord(p) for p in pieces if len(p) == 1]] = 1
        self.tokens_alone[[ord(c) for c in self.letters]] = 0
        self.joined = np.zeros((self.alone + 1, self.alone + 1), bool)
        for piece in pieces:
            at = self.classes[[ord(c) for c in piece]]
            self.joined[at[:-1], at[1:]] = True
        self.restart()

    def restart(self) -> None:
        """Forget all compiled states."""
        start = ("", ((0, "", 0),))
        self.numbers: dict[tuple[str, tuple[Open, ...]], int] = {start: 0}
        self.states = [start]
        self.borders: dict[tuple[str, str], str] = {}
        self.arcs: dict[int, tuple[int, int]] = {}
        self._resize(1 << 18)

    def _resize(self, size: int) -> None:
        self.shift = np.uint64(64 - size.bit_length() + 1)
        self.keys = np.full(size, -1, np.int64)
        self.next, self.change = np.zeros(size, np.int32), np.zeros(size, np.int8)
        for key in self.arcs:
            self._place(key)

    def _place(self, key: int) -> None:
        at = (key * int(MIX) & 0xFFFFFFFFFFFFFFFF) >> int(self.shift)
        while self.keys[at] >= 0:
            at = (at + 1) % len(self.keys)
        self.keys[at] = key
        self.next[at], self.change[at] = self.arcs[key]

    def _before(self, left: str, letter: str) -> str:
        """The piece before a growing one, or nothing where no merge could ever reach over their border."""
        found = self.borders.get((left, letter))
        if found is None:
            parts = [part + letter for _, part in self.pairs.merges(left)[0]]
            reached = any(p in self.growing or p in self.pairs.pieces for p in parts)
            found = self.borders[left, letter] = left if reached else ""
        return found

    def arc(self, state: int, letter: int) -> tuple[int, int]:
        """Next state and change of the count, compiled on first use."""
        key = state * (self.alone + 1) + letter
        if key in self.arcs:
            return self.arcs[key]
        (read, opened), new = self.states[state], self.letters[letter]
        grown = [(read[len(read) - size :] + new, size, before, count) for size, before, count in opened]
        # Exactly one piece ends here: the one that merging leaves beside the piece before it.
        piece, here = next(
            (text, count + 1) for text, _, before, count in grown
            if text in self.pairs.pieces and (not before or self.pairs.stable(before, text))
        )
        still = [(size + 1, before and self._before(before, text[0]), count - here)
                 for text, size, before, count in grown if text in self.growing]
        longest = max((size for size, _, _ in still), default=0)
        target = ((read + new)[len(read) + 1 - longest :], (*still, (0, piece, 0)))
        number = self.numbers.setdefault(target, len(self.states))
        if number == len(self.states):
            self.states.append(target)
        self.arcs[key] = number, here
        if 3 * len(self.arcs) > len(self.keys):
            self._resize(4 * len(self.keys))
        else:
            self._place(key)
        return number, here

    def _step(self, states: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = states * np.int64(self.alone + 1) + letters
        at = ((keys.view(np.uint64) * MIX) >> self.shift).view(np.int64)
        found = self.keys[at]
        if (found != keys).any():
            open_ = np.flatnonzero(found != keys)
            while len(open_):
                missing = open_[self.keys[at[open_]] < 0]
                if len(missing):
                    for key in set(keys[missing].tolist()):
                        self.arc(*divmod(key, self.alone + 1))
                    return self._step(states, letters)
                at[open_] = (at[open_] + 1) % len(self.keys)
                open_ = open_[self.keys[at[open_]] != keys[open_]]
        return self.next[at], self.change[at]

    def read(
        self, letters: np.ndarray, fresh: np.ndarray, begin: np.ndarray, end: np.ndarray, states: np.ndarray, changes: np.ndarray
    ) -> np.ndarray:
        """Read the strings ``letters[begin:end]`` from their start states, note each count's change, return the end states.

        At ``fresh`` places the machine is in its first state, whatever came before.
        """
        order = np.argsort(begin - end, kind="stable")
        at, sizes, now = begin[order], (end - begin)[order], states[order]
        active, step = int(np.count_nonzero(sizes)), 0
        while active > FEW:
            here = at[:active] + step
            before = np.where(fresh[here], 0, now[:active]).astype(np.int64)
            now[:active], changes[here] = self._step(before, letters[here])
            step += 1
            active = int(np.searchsorted(-sizes, -step, side="left"))
        for k in range(active):
            state = int(now[k])
            for i in range(int(at[k]) + step, int(at[k] + sizes[k])):
                state, changes[i] = self.arc(0 if fresh[i] else state, int(letters[i]))
            now[k] = state
        out = np.empty_like(now)
        out[order] = now
        return out

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        if len(self.states) > MOST_STATES:
            self.restart()
        prefix = self.pairs.prefix
        marked = [prefix + t if t else "" for t in texts]
        points = np.frombuffer("".join(marked).replace(" ", MARK).encode("utf-32-le"), "<u4")
        bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, marked), np.int64, len(marked)))])
        letters = self.classes[points]
        fresh = np.ones(len(points) + 1, bool)  # no piece reaches from the character before
        fresh[1:-1] = ~self.joined[letters[:-1], letters[1:]]
        fresh[bounds] = True
        changes = self.tokens_alone[points]
        # Characters that never share a piece are counted already; the machine reads the rest.
        places = np.flatnonzero(letters < self.alone)
        fresh = fresh[:-1][places]
        counted = np.zeros(len(places), np.int8)
        self._count_chunks(letters[places], fresh, counted)
        changes[places] = counted
        total = np.concatenate([[0], np.cumsum(changes, dtype=np.int64)])
        return total[bounds[1:]] - total[bounds[:-1]]

    def _count_chunks(self, letters: np.ndarray, fresh: np.ndarray, changes: np.ndarray) -> None:
        starts = np.flatnonzero(fresh)
        if not len(starts):
            return
        edges = np.arange(0, len(letters), CHUNK)
        first = starts[np.minimum(np.searchsorted(starts, edges), len(starts) - 1)]
        ends = np.minimum(edges + CHUNK, len(letters))
        known = (first >= edges) & (first < ends)  # the chunk holds a place where every state goes on alike
        first, ends = first[known], ends[known]
        states = self.read(letters, fresh, first, ends, np.zeros(len(first), np.int32), changes)
        heads, tails = ends[:-1], first[1:]
        self.read(letters, fresh, heads, tails, states[:-1], changes)
        if len(ends) and ends[-1] < len(letters):
            self.read(letters, fresh, ends[-1:], np.array([len(letters)]), states[-1:], changes)


@lru_cache(maxsize=1)
def compiled(model: bytes) -> CountingMachine:
    """A model's machine, kept with its compiled states for the next task of the same worker."""
    return CountingMachine(model)


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every whole text: the id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``model`` is the content of a merge-trained SentencePiece model file.  NULL and
    empty texts have no bytes and no tokens.  Rows with NULL or repeated ids are
    kept as they are; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = compiled(model)
        for batch in batches:
            counts = [np.zeros(0, np.int64), *(machine.count(texts) for _, texts in text_chunks(batch[2]))]
            yield pa.record_batch([batch[0], batch[1], pa.array(np.concatenate(counts))], ["id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_col).alias("id"), size.alias("n_bytes"), F.col(text_col).alias("text"))
    counted = rows.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
