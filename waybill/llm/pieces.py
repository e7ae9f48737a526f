"""SentencePiece BPE encoding and decoding of whole texts.

A text's encoding is found by search instead of by merging it from single characters:
an Aho-Corasick automaton lists the vocabulary pieces at every position, the search takes
the longest piece that is compatible with the one before it, and steps back when none
fits. Two adjacent pieces are compatible when merging their joined text from scratch gives
the same two pieces back. A bitfield remembers positions from which no encoding goes on.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACE = "▁"
#: Words with the spaces before them, and spaces at the end.
_UNITS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Entries that a worker's lookup tables may hold before they are emptied.
CACHE_ENTRIES = 400_000
#: Bytes of text that one output batch is made from.
BATCH_BYTES = 8_000_000


class PieceModel:
    """Vocabulary, scores and exact encoding of one BPE model file's content."""

    def __init__(self, content: bytes) -> None:
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=content)
        self.ids: dict[str, int] = {}
        self.scores: list[float] = []
        self.surfaces: list[bytes] = []
        self.byte_ids = [source.unk_id()] * 256
        self._matches = ahocorasick.Automaton()
        for i in range(source.get_piece_size()):
            piece = source.id_to_piece(i)
            self.scores.append(source.get_score(i))
            if source.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                self.surfaces.append(bytes([value]))
            elif source.is_control(i):
                self.surfaces.append(b"")
            elif source.is_unknown(i):
                self.surfaces.append(" ⁇ ".encode())
            else:
                self.ids[piece] = i
                self.surfaces.append(piece.replace(SPACE, " ").encode())
                self._matches.add_word(piece, (i, len(piece)))
        self._matches.make_automaton()
        self._pieces = {i: piece for piece, i in self.ids.items()}
        self._compatible: dict[tuple[int, int], bool] = {}
        self._words: dict[str, bytes] = {}
        self._separable = self._no_piece_spans()
        self._newline = self._unit("\n")
        lengths = np.array([len(x) for x in self.surfaces], dtype=np.int64)
        self._lengths = lengths
        self._starts = np.cumsum(lengths) - lengths
        self._blob = np.frombuffer(b"".join(self.surfaces), dtype=np.uint8)

    def _no_piece_spans(self) -> bool:
        """Whether words can be encoded alone: no piece goes on after a word or a line."""
        return not any(
            "\n" in piece or any(b == SPACE != a for a, b in pairwise(piece)) for piece in self.ids
        )

    def merge(self, text: str) -> list[int]:
        """Encode by merging: the best-scored adjacent pair first, the leftmost among equals.

        A character without a piece is given as minus its code point minus one.
        """
        parts = list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(parts):
                joined = parts[left] + parts[after[left]]
                if (i := self.ids.get(joined)) is not None:
                    heapq.heappush(queue, (-self.scores[i], left, joined))

        for left in range(len(parts) - 1):
            offer(left)
        while queue:
            _, left, joined = heapq.heappop(queue)
            right = after[left]
            if not parts[left] or right >= len(parts) or parts[left] + parts[right] != joined:
                continue
            parts[left], parts[right] = joined, ""
            after[left] = after[right]
            if after[right] < len(parts):
                before[after[right]] = left
            offer(before[left])
            offer(left)
        return [self.ids.get(x, -ord(x[0]) - 1) for x in parts if x]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two adjacent pieces as it is."""
        known = self._compatible.get((left, right))
        if known is None:
            if len(self._compatible) >= CACHE_ENTRIES:
                self._compatible.clear()
            text = self._pieces.get(left, "") + self._pieces[right]
            known = self.merge(text) == ([right] if left < 0 else [left, right])
            self._compatible[left, right] = known
        return known

    def search(self, text: str) -> list[int]:
        """Encode by backtracking over the pieces found in the text."""
        known, compatible = self._compatible, self.compatible
        # Most words are done when the longest match at each step fits the one before it.
        chosen, previous, covered = [], -1, 0
        for _, (piece, length) in self._matches.iter_long(text):
            if not (known.get((previous, piece)) or compatible(previous, piece)):
                break
            chosen.append(piece)
            previous = piece
            covered += length
        if covered == len(text):
            return chosen
        return self._step_back(text)

    def _step_back(self, text: str) -> list[int]:
        found: list[list[tuple[int, int]]] = [[] for _ in text]
        for last, (piece, length) in self._matches.iter(text):
            found[last + 1 - length].append((piece, last + 1))
        known, compatible = self._compatible, self.compatible
        chosen: list[tuple[int, int, int]] = []  # piece, its start, its place among the matches
        failed, at, previous = 0, 0, -1
        place = len(found[0]) - 1
        while at < len(text):
            matches = found[at]
            if not matches:  # no piece has this character, so nothing merges across it
                chosen.append((-ord(text[at]) - 1, at, 0))
                previous = -1
                at += 1
            else:
                while place >= 0:
                    piece, end = matches[place]
                    if not failed >> end & 1 and (
                        known.get((previous, piece)) or compatible(previous, piece)
                    ):
                        break
                    place -= 1
                if place < 0:
                    failed |= 1 << at
                    _, at, place = chosen.pop()
                    place -= 1
                    previous = max(chosen[-1][0], -1) if chosen else -1
                    continue
                chosen.append((piece, at, place))
                previous, at = piece, end
            place = len(found[at]) - 1 if at < len(text) else -1
        return [piece for piece, _, _ in chosen]

    def _unit(self, text: str) -> bytes:
        # Runs of spaces have pieces of equal score, which only merging orders.
        pieces = self.merge(text) if text.startswith(SPACE * 2) else self.search(text)
        ids: list[int] = []
        for piece in pieces:
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in chr(-piece - 1).encode()]
        return np.array(ids, dtype=np.int32).tobytes()

    def _word(self, word: str) -> bytes:
        """The ids of a word and the space before it, remembered for the next time."""
        ids = self._unit(SPACE + word)
        if len(word) <= 64:
            if len(self._words) >= CACHE_ENTRIES:
                self._words.clear()
            self._words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text, as 32-bit integers side by side."""
        if not text:
            return b""
        text = text.replace(SPACE, " ")
        if not self._separable:
            return self._unit(SPACE + text.replace(" ", SPACE))
        known, parts = self._words.get, []
        for number, line in enumerate(text.split("\n")):
            if number:
                parts.append(self._newline)
                if not line:
                    continue
                first, space, line = line.partition(" ")
                if first:
                    parts.append(self._unit(first))
                if not space:
                    continue
            words = line.split(" ")
            if "" in words:  # spaces side by side, or one at the end
                for unit in _UNITS.findall(SPACE + line.replace(" ", SPACE)):
                    parts.append(self._unit(unit))
            else:
                ids = [known(word) for word in words]
                if None in ids:
                    ids = [x if x is not None else self._word(w) for w, x in zip(words, ids)]
                parts += ids
        return b"".join(parts)

    def forget(self) -> None:
        """Empty the lookup tables. Workers are used again by other jobs, which need the memory."""
        self._compatible.clear()
        self._words.clear()
        pa.default_memory_pool().release_unused()

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that form no character become U+FFFD each."""
        if not len(ids):
            return ""
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        index = np.repeat(self._starts[ids] - ends + lengths, lengths) + np.arange(ends[-1])
        text = self._blob[index].tobytes()
        first = self.surfaces[ids[0]]
        return text[first[:1] == b" " and self._pieces.get(int(ids[0])) is not None :].decode("utf-8", "each_byte")


codecs.register_error("each_byte", lambda e: ("�", e.start + 1))

_MODELS: dict[str, PieceModel] = {}


def _model(content: bytes) -> PieceModel:
    """The worker's model of this content, built once for all its tasks."""
    key = hashlib.sha256(content).hexdigest()
    if key not in _MODELS:
        _MODELS.clear()
        _MODELS[key] = PieceModel(content)
    return _MODELS[key]


def _slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """A batch in parts of bounded size; one large value makes a part of its own."""
    row_bytes = batch.nbytes / max(1, batch.num_rows)
    step = max(1, int(BATCH_BYTES / max(1.0, row_bytes)))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(
    docs: DataFrame, model_path: str, text: str = "text", ids: str = "token_ids"
) -> DataFrame:
    """Replace the text column by its token ids (``array<int>``), without begin or end ids.

    NULL and empty texts give an empty array. Other columns stay. The model file is read
    here once and sent with the tasks.
    """
    content = _read(model_path)
    kept = [c for c in docs.columns if c not in (text, ids)]
    schema = T.StructType(
        [docs.schema[c] for c in kept] + [T.StructField(ids, T.ArrayType(T.IntegerType()))]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(content)
        for batch in batches:
            for part in _slices(batch, text):
                coded = [model.encode(x or "") for x in part.column(text).to_pylist()]
                ends = np.cumsum([0] + [len(x) // 4 for x in coded]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(coded), dtype=np.int32))
                column = pa.ListArray.from_arrays(pa.array(ends), values)
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + [column], kept + [ids])
        model.forget()

    return docs.select(*kept, text).mapInArrow(encode, schema)


def decode_ids(
    docs: DataFrame, model_path: str, ids: str = "token_ids", text: str = "decoded"
) -> DataFrame:
    """Add the text that the ids decode to; NULL and empty id lists give an empty text."""
    content = _read(model_path)
    kept = [c for c in docs.columns if c != text]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(text, T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(content)
        for batch in batches:
            for part in _slices(batch, ids):
                column = part.column(ids)
                ends = column.offsets.to_numpy()
                values = column.values.to_numpy(zero_copy_only=False)
                texts = [model.decode(values[a:b]) for a, b in pairwise(ends)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in kept] + [pa.array(texts, pa.string())], kept + [text]
                )
        model.forget()

    return docs.select(*kept).mapInArrow(decode, schema)
