"""Packing of tokenised documents into sequences of fixed capacity.

Only lengths are packed.  Pieces are dealt at random to groups of bounded size, and each
group is packed by bin completion: a branch-and-bound search over the undominated fillings
around the longest piece left, which starts from the best-fit packing as the one to beat.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored
from .token_counts import load_tokenizer

#: Pieces packed together; a group wastes part of one sequence at most by its size.
GROUP_PIECES = 20_000
#: Steps spent on finding fillings around one piece.
FILLINGS = 200
#: Fillings that the search takes in all, for each sequence of the best-fit packing.
BRANCHES = 4
#: Memory for words whose token ids a process remembers; older ones may take as much again.
MEMORY = 130 << 20
#: What a remembered word takes besides its own bytes and those of its ids.
WORD_BYTES = 200


class WordTokens:
    """Token ids of texts for a tokenizer that splits at white space and drops it.

    Such a tokenizer treats each word alike wherever it stands, so words are encoded once.
    If it also sets a final comma or full stop apart and ignores case, words of Latin letters
    are encoded once for all these forms, by the tokenizer's model alone.
    """

    def __init__(self, path: str, memory: int = MEMORY):
        self.memory = memory
        self.tokenizer = load_tokenizer(path)
        whole = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        if whole("a\n b") != whole("a") + whole("b"):
            raise ValueError(f"{path} keeps white space in its tokens")
        self.marks = {mark: np.array(whole(mark.decode()), "<u4").tobytes() for mark in (b",", b".", b"")}
        special = self.tokenizer.get_added_tokens_decoder().values()
        self.letters: dict[int, str] = {}
        if (whole("Ab,") == whole("ab") + whole(",") and whole("aB.") == whole("ab") + whole(".")
                and self.tokenizer.pre_tokenizer and not any(t.content.isalpha() for t in special)):
            for letter in filter(str.islower, map(chr, range(0x180))):
                units = self.tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
                if letter.isalpha() and whole(letter) == whole(letter.upper()) == self._model_ids(units):
                    self.letters[ord(letter)] = units
        self.plain = re.compile(f"[{''.join(map(chr, self.letters))}]+" if self.letters else r"(?!)")
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.held = 0

    def _model_ids(self, units: str) -> list[int]:
        return [token.id for token in self.tokenizer.model.tokenize(units)]

    def _remember(self, word: bytes, ids: bytes) -> bytes:
        self.known[word] = ids
        self.held += len(word) + len(ids) + WORD_BYTES
        return ids

    def _learn(self, words: set[bytes]) -> None:
        others = []
        for word in words:
            ids = self.older.get(word)
            if ids is None:
                mark = word[-1:] if word[-1:] in self.marks else b""
                letters = (word[:-1] if mark else word).decode().lower()
                if not self.plain.fullmatch(letters):
                    others.append(word)
                    continue
                stem = letters.encode()
                ids = self.known.get(stem) or self.older.get(stem) or self._remember(
                    stem, np.array(self._model_ids(letters.translate(self.letters)), "<u4").tobytes())
                ids += self.marks[mark]
            self._remember(word, ids)
        for at in range(0, len(others), 20_000):
            some = others[at:at + 20_000]
            encoded = self.tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
            for word, encoding in zip(some, encoded):
                self._remember(word, np.array(encoding.ids, "<u4").tobytes())

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        words = text.encode().split()
        new = set(words).difference(self.known)
        if self.held > self.memory:
            self.older, self.known, self.held, new = self.known, {}, 0, set(words)
        self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=2)
def word_tokens(path: str, memory: int) -> WordTokens:
    return WordTokens(path, memory)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True,
                 memory: int = MEMORY) -> DataFrame:
    """Tokenised documents, cut only where they exceed ``capacity``.

    ``(doc_id, piece, start, length, ids_crc32, ids)``: each document is its token ids and
    then ``end_id``; a null text is an empty one.  ``ids`` holds little-endian unsigned
    32-bit integers; ``with_ids=False`` leaves it null, for plans that need lengths only.
    ``memory`` bounds the bytes of the words that each process remembers; fewer take more time.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # what earlier stages left in this process
        tokens, end, width = word_tokens(tokenizer_path, memory), np.uint32(end_id).tobytes(), 4 * capacity
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                part = batch.slice(at, 500)
                for doc, text in zip(part.column(0).to_pylist(), part.column(1)):
                    ids = tokens.ids(text.as_py() or "") + end
                    for piece, low in enumerate(range(0, len(ids), width)):
                        own = ids[low:low + width]
                        rows.append((doc, piece, low // 4, len(own) // 4, zlib.crc32(own),
                                     own if with_ids else None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, k) for v, k in zip(zip(*rows), kinds)], names)

    return (docs.select(F.col(id_col).cast("long"), F.col(text_col))
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, "
                             "ids_crc32 long, ids binary"))


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Best-fit decreasing: each length goes to the fullest sequence that has room."""
    with_room: dict[int, list[list[int]]] = {}
    rooms, filled = 0, []
    for length in sorted(lengths, reverse=True):
        fits = rooms >> length
        room = length + (fits & -fits).bit_length() - 1 if fits else capacity
        if fits:
            sequence = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            filled.append(sequence := [])
        sequence.append(length)
        left = with_room.setdefault(room - length, [])
        left.append(sequence)
        rooms |= 1 << (room - length)
    return filled


def _dominated(filling: tuple[int, ...], unused: int, waste: int) -> bool:
    """Whether an unused length could replace some of ``filling`` and leave no more waste.

    It may take the place of several lengths with the same sum, or of any that are shorter by
    no more than ``waste``.  A packing with the other filling is then as good.
    """
    single, several = 1, 0  # sums of at most one length, and of two or more, as bits
    for length in filling:
        several |= several << length | (single & ~1) << length
        single |= 1 << length
    longer, reach = (single | several) << 1, 1
    while reach < waste:
        step = min(reach, waste - reach)
        longer |= longer << step
        reach += step
    return bool(unused & (several | (longer if waste else 0)))


def _fillings(counts: list[int], present: int, capacity: int, most: int, tries: int) -> Iterator[tuple[int, ...]]:
    """Undominated sequences around the longest length left that waste at most ``most``.

    Those without waste come first, as they are found, then the others by their waste.
    """
    longest = present.bit_length() - 1
    counts[longest] -= 1
    free = present if counts[longest] else present ^ 1 << longest
    counts[longest] += 1
    wasteful = []
    stack = [(capacity - longest, capacity, ())]
    while stack and tries:
        tries -= 1
        left, largest, chosen = stack.pop()
        length = (free & ((1 << (min(left, largest) + 1)) - 1)).bit_length() - 1
        if length > 0:
            # A filling without more of this length uses shorter ones; it is tried after this branch.
            stack.append((left, length - 1, chosen))
            if chosen.count(length) + (length == longest) < counts[length]:
                stack.append((left - length, length, (*chosen, length)))
        elif left <= most:
            used_up = sum(1 << n for n in set(chosen) if chosen.count(n) + (n == longest) == counts[n])
            if not _dominated(chosen, free & ~used_up, left):
                if left:
                    wasteful.append((left, (longest, *chosen)))
                else:
                    yield (longest, *chosen)
    for _, filling in sorted(wasteful, key=lambda found: found[0]):
        yield filling


def bin_completion(lengths: list[int], capacity: int, tries: int = FILLINGS,
                   branches: int | None = None) -> list[list[int]]:
    """Sequences of lengths, no more than best fit needs and as few as the search finds.

    Branch and bound: each level fills one sequence around the longest length left, and a branch
    ends once it has wasted more than one sequence fewer than the best packing allows.  The search
    takes ``branches`` fillings in all (default: ``BRANCHES`` for each sequence) and looks at
    ``tries`` steps for each sequence; where neither runs out, the result is the least possible.
    """
    best = best_fit(lengths, capacity)
    bound = -(-sum(lengths) // capacity)
    branches = BRANCHES * len(best) if branches is None else branches
    counts = np.bincount(lengths, minlength=capacity + 1).tolist() if lengths else []
    present = sum(1 << length for length, count in enumerate(counts) if count)
    spare = (len(best) - 1) * capacity - sum(lengths)
    taken: list[tuple[int, ...]] = []
    levels = [_fillings(counts, present, capacity, spare, tries)] if len(best) > bound else []
    while levels and branches and len(best) > bound:
        if len(taken) == len(levels):  # the last filling of this level has been searched
            for length in (undone := taken.pop()):
                counts[length] += 1
                present |= 1 << length
            spare += capacity - sum(undone)
        filling = next(levels[-1], None)
        if filling is None:
            levels.pop()
            continue
        branches -= 1
        for length in filling:
            counts[length] -= 1
            if not counts[length]:
                present ^= 1 << length
        taken.append(filling)
        spare -= capacity - sum(filling)
        if spare >= 0 and not present:
            best = [list(sequence) for sequence in taken]
            spare -= capacity
        elif spare >= 0:
            levels.append(_fillings(counts, present, capacity, spare, tries))
    return best


def pack(pieces: DataFrame, capacity: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there, gapless from 0.

    ``pieces`` needs ``length`` between 1 and ``capacity``; its other columns are kept.
    Equal rows are packed as separate pieces.
    """
    groups = max(1, -(-pieces.count() // group_pieces))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("length", kind="stable", ignore_index=True)
        lengths = rows["length"].to_numpy()
        following = dict(zip(*np.unique(lengths, return_index=True)))
        order, sequence, offset = [], [], []
        for number, members in enumerate(bin_completion(lengths.tolist(), capacity)):
            place = 0
            for length in members:
                order.append(following[length])
                following[length] += 1
                sequence.append(number)
                offset.append(place)
                place += length
        rows = rows.iloc[order]
        rows["sequence_id"] = rows.pop("__group").astype("int64") * (1 << 32) + sequence
        return rows.assign(offset=offset)

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return (pieces.withColumn("__group", (F.rand(17) * groups).cast("int"))
            .groupBy("__group").applyInPandas(fill, schema))


def packed_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048,
                     id_col: str = "doc_id", text_col: str = "text", memory: int = MEMORY) -> DataFrame:
    """The packing plan of a table of documents: one row per piece, without its ids.

    ``memory`` is as in :func:`token_pieces`.
    """
    pieces = token_pieces(docs, tokenizer_path, capacity, id_col=id_col, text_col=text_col,
                          with_ids=False, memory=memory).drop("ids")
    return pack(stored(pieces, "pieces"), capacity)


def packed_sequences(pieces: DataFrame, plan: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the token ids of every sequence of a plan.

    ``pieces`` are :func:`token_pieces` with ids of the same documents, whose ids are unique.
    """
    placed = plan.select("doc_id", "piece", "sequence_id", "offset").join(
        pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"])
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.expr("aggregate(parts, X'', (a, p) -> a || p.ids)").alias("ids"))
