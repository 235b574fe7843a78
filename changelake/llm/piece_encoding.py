"""SentencePiece encoding of merge-type (BPE) models through a table of prefixes.

The pieces of a text are final exactly if no merge crosses the border of any two neighbours.
So every prefix has one last piece: the one among the pieces that end there which gets along
with the last piece of what stands before it.  An automaton names the candidates, the table
keeps one piece per prefix, and the text's pieces are read off it from the end.  The work
grows with the length of the text, however long its words are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Pieces of short words and tested pairs that a process remembers, each at most this many.
REMEMBERED = 300_000
REMEMBERED_CHARS = 40
#: Rows handed back to Spark at once.
BATCH_ROWS = 200


class PrefixTable:
    """Piece ids of texts for one model file."""

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not (
            model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {model.id_to_piece(i): i for i in ids}
        self.costs = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        # No piece holds a space after a letter, or an unknown character: merges stop there.
        letters = "".join(re.escape(c) for c in self.ids if len(c) == 1 and c != SPACE)
        self.words = re.compile(f"{SPACE}*[{letters}]+|{SPACE}+|.", re.DOTALL)
        self.histories: dict[str, list | None] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        probe = "  ".join(piece.replace(SPACE, " ") for piece in list(self.ids)[::50])
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids) or (
                self.encode(probe).tolist() != model.encode(probe)):
            raise ValueError(f"{path} is no merge-type model with pieces inside words")

    def _history(self, piece: str) -> list[tuple[float, int, str, str]] | None:
        """The merges that build a piece from its characters: cost, place, and the first and
        last part after each.  None if merging the characters ends in other pieces."""
        if piece not in self.histories:
            parts, places, merges = list(piece), list(range(len(piece))), []
            while len(parts) > 1:
                cost, place, i = min(
                    ((self.costs[a + b], places[i], i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                     if a + b in self.costs), default=(0, 0, None))
                if i is None:
                    merges = None
                    break
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
                del places[i + 1]
                merges.append((cost, place, parts[0], parts[-1]))
            self.histories[piece] = merges
        return self.histories[piece]

    def _compatible(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces together gives just these two.

        Replays both histories in the order in which merges happen, cheapest first and then
        from the left, and looks for a merge across the border whose turn comes before them.
        """
        before, after = self._history(left), self._history(right)
        if before is None or after is None:
            return False
        end = (float("inf"), 0)
        size, tail, head, i, j = len(left), left[-1], right[0], 0, 0
        while True:
            own = before[i][:2] if i < len(before) else end
            other = (after[j][0], size + after[j][1]) if j < len(after) else end
            cost = self.costs.get(tail + head)
            if cost is not None and (cost, size - len(tail)) < min(own, other):
                return False
            if own is end and other is end:
                return True
            if own < other:
                tail, i = before[i][3], i + 1
            else:
                head, j = after[j][2], j + 1

    def _word(self, word: str) -> bytes:
        if word not in self.ids and len(word) == 1:
            return np.array([self.model.piece_to_id(f"<0x{b:02X}>") for b in word.encode()], "<i4").tobytes()
        last: list[str | None] = [None] * (len(word) + 1)
        pairs = self.pairs
        for end, piece in self.automaton.iter(word):
            if last[end + 1] is None:
                before = last[end + 1 - len(piece)]
                if before is None:  # the piece starts the word
                    fits = self._history(piece) is not None
                else:
                    fits = pairs.get((before, piece))
                    if fits is None:
                        if len(pairs) >= REMEMBERED:
                            pairs.clear()
                        fits = pairs[before, piece] = self._compatible(before, piece)
                if fits:
                    last[end + 1] = piece
        found, end = [], len(word)
        while end:
            found.append(self.ids[last[end]])
            end -= len(last[end])
        return np.array(found[::-1], "<i4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The text's piece ids, without ids for its begin or end."""
        known, found = self.known, []
        for word in self.words.findall(self.model.normalize(text)):
            ids = known.get(word)
            if ids is None:
                ids = self._word(word)
                if len(word) <= REMEMBERED_CHARS:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[word] = ids
            found.append(ids)
        return np.frombuffer(b"".join(found), "<i4")


@lru_cache(maxsize=2)
def prefix_table(path: str) -> PrefixTable:
    return PrefixTable(path)


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, ids, decoded)`` for every row of ``docs``: the piece ids of the whole text
    and the text that they decode to.

    No ids are added for begin or end.  A null text counts as empty and has no ids.  Rows that
    repeat, or have no id, are encoded like any other; further columns of ``docs`` are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = prefix_table(model_path)
        for batch in batches:
            for at in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                ids = [table.encode(text.as_py() or "") for text in part.column(1)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                     pa.array([table.model.decode(i.tolist()) for i in ids], pa.string())],
                    ["doc_id", "ids", "decoded"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(encode, "doc_id long, ids array<int>, decoded string"))
