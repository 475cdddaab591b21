"""SentencePiece encoding and decoding as a weighted finite-state transducer.

Three transducers are composed with each input: the normaliser (space marks and
the leading mark), the pieces with byte fallback for characters that no piece
holds, and for merge-trained models an acceptor of piece pairs.  A pair has
weight zero when merging its joined text gives the same two pieces back, and
infinite weight otherwise.  The path of least total weight (the tropical
semiring) is then the model's own segmentation; unigram models weigh each piece
with its negative score instead.

Pieces never reach over the start of a new word, so paths are searched word by
word, and the ids of words seen before are remembered.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

MARK = "▁"
CLOSING = ".,;:!?\n"
NORMAL, UNKNOWN, CONTROL, USER, BYTE = 1, 2, 3, 4, 6
UNIGRAM, BPE = 1, 2
REMEMBERED = 500_000
#: Longer words are searched from left to right, which needs no recursion.
SHORT = 100


class Transducer:
    """Text to piece ids and back for one SentencePiece model (given as the model file's bytes).

    Supported are models without a character map, whose spaces are kept and
    marked; others raise ``ValueError``.
    """

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        rules, self.kind = spec.normalizer_spec, spec.trainer_spec.model_type
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("the model's normaliser is not supported")
        if self.kind not in (UNIGRAM, BPE) or spec.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("the model's kind is not supported")
        self.prefix = MARK if rules.add_dummy_prefix else ""
        self.pieces = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == NORMAL}
        if any(p.type == USER for p in spec.pieces) or any(MARK in p.lstrip(MARK) for p in self.pieces):
            raise ValueError("pieces that reach over word starts are not supported")
        self.scores = [p.score for p in spec.pieces]
        self.unknown = next(i for i, p in enumerate(spec.pieces) if p.type == UNKNOWN)
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == BYTE}
        self.longest = max(map(len, self.pieces))
        self.output = [b"" if p.type == CONTROL else bytes([int(p.piece[3:5], 16)]) if p.type == BYTE
                       else p.piece.replace(MARK, " ").encode() for p in spec.pieces]
        self.output[self.unknown] = " ⁇ ".encode()
        self.breaks = not any("\n" in p for p in self.pieces)
        after_letters = {b for p in self.pieces for a, b in pairwise(p) if a.isalpha()}
        #: Marks that no piece joins to a letter before them, so a word and its closing marks have paths of their own.
        self.closing = "".join(c for c in CLOSING if c not in after_letters)
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.ranks = {p: -self.scores[i] for p, i in self.pieces.items()}
        self.edges: dict[str, tuple[list[tuple[float, str]], list[tuple[float, str]]]] = {}

    def merges(self, piece: str) -> tuple[list[tuple[float, str]], list[tuple[float, str]]]:
        """How a piece's own merges go: the rank of each next merge, with the piece's last and first part before it.

        Merges always join the best-scored neighbours, the leftmost first among equals.
        """
        if piece not in self.edges:
            parts = list(piece)
            lasts, firsts = [], []
            while len(parts) > 1:
                ranks = [self.ranks.get(a + b, inf) for a, b in pairwise(parts)]
                best = min(ranks)
                at = ranks.index(best)
                lasts.append((best, parts[-1]))
                firsts.append((best, parts[0]))
                if best == inf:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.edges[piece] = [*lasts, (inf, parts[-1])], [*firsts, (inf, parts[0])]
        return self.edges[piece]

    def stable(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces stay as they are when their joined text is merged.

        Follows both pieces' merges in order of rank; they fall apart if the parts at
        their border would ever be joined first.
        """
        known = self.pairs.get((left, right))
        if known is None:
            lasts, firsts = self.merges(left)[0], self.merges(right)[1]
            i = j = 0
            known = True
            while known:
                (here, last), (there, first) = lasts[i], firsts[j]
                across = self.ranks.get(last + first, inf)
                known = not (across < here and across <= there)
                if here == there == inf:
                    break
                i, j = (i + 1, j) if here <= there else (i, j + 1)
            if len(self.pairs) >= REMEMBERED // 2:
                self.pairs.clear()
            self.pairs[left, right] = known
        return known

    def _ending(self, word: str, end: int, last: list[str | None]) -> str:
        """Piece that ends the only finite path to a place in a word, looking back just as far as needed."""
        if last[end] is None:
            last[end] = ""
            if word[end - 1] in self.pieces:
                for start in range(end - self.longest if end > self.longest else 0, end):
                    piece = word[start:end]
                    if piece in self.pieces:
                        before = last[start]
                        if before is None:
                            before = self._ending(word, start, last)
                        if not before or self.stable(before, piece):
                            last[end] = piece
                            break
        return last[end]

    def path(self, word: str) -> list[int]:
        """Ids on the path of least weight through the composed transducers."""
        if self.kind == BPE and len(word) <= SHORT:
            last = ["", *[None] * len(word)]
            self._ending(word, len(word), last)
            end = len(word)
            while end:
                end -= len(self._ending(word, end, last)) or 1
            return self._ids(word, last)
        return self._ids(word, self._endings(word))

    def _endings(self, word: str) -> list[str]:
        """Piece that ends the best path to each place in a word, from left to right."""
        pieces, merges = self.pieces, self.kind == BPE
        weight = [0.0] + [inf] * len(word)
        last: list[str] = [""] * (len(word) + 1)
        for end in range(1, len(word) + 1):
            if word[end - 1] not in pieces:  # byte fallback: the character's only arc
                weight[end], last[end] = weight[end - 1], ""
                continue
            for start in range(max(0, end - self.longest), end):
                piece = word[start:end]
                if piece in pieces and weight[start] < inf:
                    if merges:
                        if not last[start] or self.stable(last[start], piece):
                            weight[end], last[end] = weight[start], piece
                            break
                    elif (total := weight[start] - self.scores[pieces[piece]]) < weight[end]:
                        weight[end], last[end] = total, piece
        return last

    def _ids(self, word: str, last: list[str]) -> list[int]:
        pieces = self.pieces
        ids: list[int] = []
        end = len(word)
        while end:
            if last[end]:
                ids.append(pieces[last[end]])
                end -= len(last[end])
            else:
                end -= 1
                octets = word[end].encode("utf-8", "replace")
                ids += [self.bytes.get(b, self.unknown) for b in reversed(octets)] if self.bytes else [self.unknown]
        return ids[::-1]

    def _word(self, word: str) -> bytes:
        found = self.words.get(word)
        if found is None:
            stem = word.rstrip(self.closing)
            if len(stem) < len(word) and stem[-1:].isalpha():
                found = self._word(stem) + self._word(word[len(stem) :])
            else:
                found = array("i", self.path(word)).tobytes()
            self.words[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers."""
        if not text:
            return b""
        if len(self.words) > REMEMBERED:
            self.words.clear()
        marked = (self.prefix + text).replace(" ", MARK)
        if self.breaks:
            marked = marked.replace("\n", "\n\0")
        if MARK + MARK in marked or "\0" in text:
            units = re.findall(f"{MARK}*[^{MARK}\n]*\n?|\n", (self.prefix + text).replace(" ", MARK))
        else:  # a mark starts a word, and a line break ends one
            units = marked.replace(MARK, "\0" + MARK).split("\0")
        return b"".join(map(self._word, units))

    def decode(self, ids: list[int]) -> str:
        """Text of piece ids; bytes that are no valid UTF-8 become replacement characters."""
        text = b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=1)
def compiled(model: bytes) -> Transducer:
    """A model's transducer, kept with the words it has seen for the next task of the same worker."""
    return Transducer(model)


def encode_and_decode(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode the ids again: id, ``n_tokens``, ``ids`` and the decoded ``text``.

    NULL texts give NULL in all three; an empty text has no ids and decodes to an
    empty text.  Rows with NULL or repeated document ids are kept as they are;
    other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = compiled(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                valid = some[1].is_valid()
                found = [np.frombuffer(machine.encode(x.as_py() or ""), np.int32) for x in some[1]]
                sizes = np.fromiter(map(len, found), np.int64, len(found))
                texts = [machine.decode(x.tolist()) for x in found]
                empty = ~valid.to_numpy(zero_copy_only=False)
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                ids = pa.ListArray.from_arrays(offsets, np.concatenate(found), mask=pa.array(empty))
                yield pa.record_batch(
                    [some[0], pa.array(sizes, mask=empty), ids, pa.array(texts, pa.string(), mask=empty)],
                    ["id", "n_tokens", "ids", "text"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, n_tokens long, ids array<int>, text string").withColumnRenamed("id", id_col)
