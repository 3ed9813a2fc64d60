"""SentencePiece encoding and decoding with array passes instead of a loop per text.

A text falls into words that no piece crosses, and a task encodes each distinct word
once.  Words of equal length advance together through a Viterbi search: hashes of
their substrings are looked up among the sorted hashes of all pieces, and the best
last piece of every prefix is kept as a backpointer.

Unigram models sum piece scores.  A BPE model has exactly one valid last piece for
each prefix: the one that its merge order leaves standing next to the piece before
it.  There, the search scores a valid pair 0 and every other pair minus infinity.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.arrow_text import SpanHashes, list_array, text_slices

# Distinct words whose pieces a task remembers.
CACHED_WORDS = 1_000_000
# Longer words of BPE models, in bytes, are merged one by one: a search step per byte takes too long for them.
LONG_WORD = 10_000
_SPACE = "▁"


def merge_pieces(text: str, ranks: dict[str, float]) -> tuple[list[str], tuple[str, str] | None]:
    """Byte-pair merges of one text, lowest rank first and leftmost on ties; also the last pair merged."""
    parts: list[str | None] = list(text)
    before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
    queue: list[tuple[float, int, int, str]] = []

    def offer(a: int, b: int) -> None:
        if a >= 0 and b < len(parts) and (joined := parts[a] + parts[b]) in ranks:
            heapq.heappush(queue, (ranks[joined], a, b, joined))

    for i in range(len(parts) - 1):
        offer(i, i + 1)
    last = None
    while queue:
        _, a, b, joined = heapq.heappop(queue)
        if parts[a] is None or parts[b] is None or after[a] != b or parts[a] + parts[b] != joined:
            continue
        last = (parts[a], parts[b])
        parts[a], parts[b] = joined, None
        after[a] = after[b]
        if after[a] < len(parts):
            before[after[a]] = a
        offer(before[a], a)
        offer(a, after[a])
    return [p for p in parts if p is not None], last


class PieceModel:
    """Lookup arrays of a model file.  Their size follows the vocabulary, not the texts."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        self.digest = hashlib.sha256(model).hexdigest()
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        normal, kinds = proto.normalizer_spec, proto.pieces[0]
        if normal.precompiled_charsmap or normal.remove_extra_whitespaces or not normal.escape_whitespaces:
            raise ValueError("only models that keep the text as it is are supported")
        if not proto.trainer_spec.byte_fallback:
            raise ValueError("only models with byte fallback are supported")
        self.bpe = proto.trainer_spec.model_type == proto.trainer_spec.BPE
        self.prefix = normal.add_dummy_prefix
        pieces = [p.piece for p in proto.pieces]
        types = np.array([p.type for p in proto.pieces])
        self.score = np.array([p.score for p in proto.pieces])
        self.byte_ids = np.zeros(256, np.int32)
        for i in np.flatnonzero(types == kinds.BYTE):
            self.byte_ids[int(pieces[i][1:-1], 16)] = i
        normal_ids = [int(i) for i in np.flatnonzero(np.isin(types, (kinds.NORMAL, kinds.USER_DEFINED)))]
        self.unknown_score = self.score[normal_ids].min() - 10

        # What each id decodes to.
        out = [b""] * len(pieces)
        for i in normal_ids:
            out[i] = pieces[i].replace(_SPACE, " ").encode()
        for value, i in enumerate(self.byte_ids.tolist()):
            out[i] = bytes([value])
        out[proto.trainer_spec.unk_id] = " ⁇ ".encode()
        self.out_sizes = np.array([len(x) for x in out])
        self.out_starts = np.cumsum(self.out_sizes) - self.out_sizes
        self.out_bytes = np.frombuffer(b"".join(out), np.uint8)

        # Runs of spaces are words of their own; every other piece has a space at most at its start.
        self.space_id = pieces.index(_SPACE)
        self.run_ids = {p: i for i, p in enumerate(pieces) if p.strip(_SPACE) == "" and p}
        self.run_ranks = {p: -self.score[i] for p, i in self.run_ids.items() if len(p) > 1}
        words = [i for i in normal_ids if pieces[i] not in self.run_ranks]
        if any(_SPACE in pieces[i][1:] for i in words):
            raise ValueError("pieces that cross words are not supported")
        if self.bpe:
            words = self._learn_merges(pieces, words)
        encoded = [pieces[i].replace(_SPACE, " ").encode() for i in words]
        sizes = np.array([len(x) for x in encoded])
        ends = np.cumsum(sizes)
        keys = SpanHashes(np.frombuffer(b"".join(encoded), np.uint8)).of(ends - sizes, ends)
        order = np.argsort(keys)
        self.keys, self.key_ids = keys[order], np.array(words, np.int32)[order]
        self.key_starts = np.zeros(1 << 20, bool)  # upper bits that any key has
        self.key_starts[self.keys >> np.uint64(44)] = True
        self.longest = int(sizes.max())
        # Successive bytes that some piece holds; words end wherever the text has others.
        joined = np.frombuffer(b"".join(encoded), np.uint8)
        inner = np.ones(len(joined), bool)
        inner[ends - 1] = False
        self.joins = np.zeros((256, 256), bool)
        self.joins[joined[:-1][inner[:-1]], joined[1:][inner[:-1]]] = True

    def _learn_merges(self, pieces: list[str], words: list[int]) -> list[int]:
        """For each piece, the pair it is merged from; for each pair that can merge, the merge's rank."""
        ids = {pieces[i]: i for i in words}
        ranks = {p: -self.score[i] for p, i in ids.items() if len(p) > 1}
        self.word_ids, self.word_ranks = ids, ranks
        self.rank = np.full(len(pieces), -np.inf)
        self.left, self.right = np.arange(len(pieces)), np.arange(len(pieces))
        pairs, reachable = {}, []
        for piece, i in ids.items():
            if len(piece) > 1:
                parts, last = merge_pieces(piece, ranks)
                for cut in range(1, len(piece)):
                    a, b = ids.get(piece[:cut]), ids.get(piece[cut:])
                    if a is not None and b is not None:
                        pairs[a * len(pieces) + b] = ranks[piece]
                if len(parts) > 1 or last[0] not in ids or last[1] not in ids:
                    continue  # the merge order never forms this piece
                self.rank[i], self.left[i], self.right[i] = ranks[piece], ids[last[0]], ids[last[1]]
            reachable.append(i)
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pairs.tolist()])
        return reachable

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Piece ids of substring hashes, -1 where there is no such piece."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.key_ids[at], -1).astype(np.int64)

    def stand_together(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether the merge order leaves the border between two pieces in place.

        Undoes the later of the two pieces' last merges again and again; the border
        falls if at any moment the parts beside it would have merged before that.
        """
        codes, back = np.unique(first.astype(np.int64) * len(self.rank) + second, return_inverse=True)
        a, b = codes // len(self.rank), codes % len(self.rank)
        until_a, until_b = np.full(len(codes), np.inf), np.full(len(codes), np.inf)
        good, open_ = np.ones(len(codes), bool), np.arange(len(codes))
        while len(open_):
            x, y = a[open_], b[open_]
            pair = x * len(self.rank) + y
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            rank = np.where(self.pairs[at] == pair, self.pair_ranks[at], np.inf)
            falls = (rank < until_a[open_]) & (rank <= until_b[open_]) & np.isfinite(rank)
            good[open_[falls]] = False
            more = ~falls & ((self.rank[x] > -np.inf) | (self.rank[y] > -np.inf))
            undo_a = more & (self.rank[x] > self.rank[y])
            undo_b = more & ~undo_a
            until_a[open_[undo_a]], a[open_[undo_a]] = self.rank[x[undo_a]], self.right[x[undo_a]]
            until_b[open_[undo_b]], b[open_[undo_b]] = self.rank[y[undo_b]], self.left[y[undo_b]]
            open_ = open_[more]
        return good[back]

    def encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in turn, and the number of ids of each."""
        sizes = ends - starts
        hashes = SpanHashes(data)
        char_start = np.append((data & 0xC0) != 0x80, True)
        word_of, place, ids = [], [], []
        for size in np.unique(sizes):
            group = np.flatnonzero(sizes == size)
            if self.bpe and size > LONG_WORD:
                for i in group.tolist():
                    ids.append(self._merge_word(data[starts[i]:ends[i]].tobytes().decode()))
                    word_of.append(np.full(len(ids[-1]), i))
                    place.append(np.arange(len(ids[-1])))
                continue
            for part in np.array_split(group, min(len(group), -(-len(group) * int(size) // 400_000))):
                found = self._encode_equal(data, hashes, char_start, starts[part], int(size))
                word_of.append(part[found[0]])
                place.append(found[1])
                ids.append(found[2])
        word_of, place, ids = map(np.concatenate, (word_of, place, ids))
        return ids[np.lexsort((place, word_of))], np.bincount(word_of, minlength=len(starts))

    def _merge_word(self, word: str) -> np.ndarray:
        out = []
        for piece in merge_pieces(word.replace(" ", _SPACE), self.word_ranks)[0]:
            known = self.word_ids.get(piece)
            out += self.byte_ids[list(piece.encode())].tolist() if known is None else [known]
        return np.array(out, np.int32)

    def _encode_equal(self, data, hashes, char_start, starts, size):
        """Word, place and id of every piece of words of one size."""
        count, rows = len(starts), np.arange(len(starts))
        best = np.full((count, size + 1), -np.inf)
        best[:, 0] = 0
        last = np.full((count, size + 1), -1, np.int64)
        step = np.zeros((count, size + 1), np.int32)
        words = hashes.words(starts, size)
        borders = char_start[starts[:, None] + np.arange(size + 1)]
        char_begin = np.maximum.accumulate(np.where(borders, np.arange(size + 1), 0), axis=1)
        for end in range(1, size + 1):
            low = max(0, end - self.longest)
            keys = hashes.substrings(words, low, end)
            at, begin = np.nonzero(self.key_starts[keys >> np.uint64(44)])
            ids = self.lookup(keys[at, begin])
            at, begin, ids = at[ids >= 0], begin[ids >= 0] + low, ids[ids >= 0]
            # A character that is no piece stands alone and later becomes its bytes.
            alone = borders[:, end].copy()
            own = char_begin[:, end - 1]
            alone[at[begin == own[at]]] = False
            alone = np.flatnonzero(alone)
            at, begin = np.append(at, alone), np.append(begin, own[alone])
            ids = np.append(ids, np.full(len(alone), -1))
            if self.bpe:
                before = last[at, begin]
                check = np.flatnonzero((before >= 0) & (ids >= 0))
                valid = best[at, begin] > -np.inf
                valid[check] &= self.stand_together(before[check], ids[check])
                at, begin, ids = at[valid], begin[valid], ids[valid]
                gain = np.zeros(len(at))
            else:
                gain = np.where(ids >= 0, self.score[ids], self.unknown_score)
            table = np.full((count, end - low), -np.inf)
            chosen = np.full((count, end - low), -1, np.int64)
            table[at, begin - low] = best[at, begin] + gain
            chosen[at, begin - low] = ids
            top = table.argmax(axis=1)
            best[:, end] = table[rows, top]
            last[:, end] = chosen[rows, top]
            step[:, end] = end - low - top
        # Follow the backpointers of all words together.
        word_of, place, out = [], [], []
        at = np.full(count, size)
        while (live := np.flatnonzero(at > 0)).size:
            ids, length = last[live, at[live]], step[live, at[live]]
            known = ids >= 0
            word_of.append(live[known])
            place.append((at[live] - length)[known])
            out.append(ids[known])
            lost, many = live[~known], length[~known]
            offset = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            begin = np.repeat(at[lost] - many, many) + offset
            word_of.append(np.repeat(lost, many))
            place.append(begin)
            out.append(self.byte_ids[data[np.repeat(starts[lost], many) + begin]])
            at[live] -= length
        return np.concatenate(word_of), np.concatenate(place), np.concatenate(out).astype(np.int32)

    def encode_run(self, spaces: int) -> list[int]:
        return [self.run_ids[p] for p in merge_pieces(_SPACE * spaces, self.run_ranks)[0]]

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        sizes = self.out_sizes[ids]
        ends = np.cumsum(sizes)
        source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.out_starts[ids] - (ends - sizes), sizes)
        data = self.out_bytes[source].tobytes()
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        skip = int(self.prefix)
        texts = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            if skip and data[a:a + 1] == b" ":
                a += 1
            texts.append(data[a:b].decode(errors="replace"))
        return pa.array(texts, pa.string())


class _WordMemory:
    """Pieces of the words that this Python worker has met, found by the word's hash."""

    _current: tuple[str, _WordMemory] | None = None

    @classmethod
    def of(cls, model: PieceModel) -> _WordMemory:
        """The memory that earlier tasks of this worker filled for the same model, or a new one."""
        if cls._current is None or cls._current[0] != model.digest:
            cls._current = model.digest, cls(model)
        return cls._current[1]

    def __init__(self, model: PieceModel):
        self.model = model
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = self.counts = np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.int32), 0

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        keys, first, back = np.unique(SpanHashes(data).of(starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        if new.any():
            ids, counts = self.model.encode_words(data, starts[first[new]], ends[first[new]])
            if self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids[:self.used], np.zeros(self.used + len(ids), np.int32)])
            self.ids[self.used:self.used + len(ids)] = ids
            self.starts = np.insert(self.starts, at[new], self.used + np.cumsum(counts) - counts)
            self.counts = np.insert(self.counts, at[new], counts)
            self.keys = np.insert(self.keys, at[new], keys[new])
            self.used += len(ids)
            at = np.searchsorted(self.keys, keys)
        own = at[back]
        counts = self.counts[own]
        total = np.cumsum(counts)
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.starts[own] - (total - counts), counts)]
        if len(self.keys) > CACHED_WORDS:
            self.clear()
        return ids, counts


def _encode_slice(memory: _WordMemory, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts of a slice, and the number of ids of each text."""
    model = memory.model
    if model.prefix:  # a space goes before every text that is not empty
        filled = offsets[:-1][np.diff(offsets) > 0]
        data = np.insert(data, filled, 32)
        offsets = offsets + np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
    space = data == 32
    row_start = np.zeros(len(data) + 1, bool)
    row_start[offsets] = True
    apart = np.ones(len(data) + 1, bool)
    apart[1:-1] = ~model.joins[data[:-1], data[1:]] & ((data[1:] & 0xC0) != 0x80)
    apart |= row_start
    # A word takes the last space before it along; all other spaces form runs.
    in_run = space & apart[1:]
    begins = apart[:-1] & ~(in_run & np.concatenate([[False], in_run[:-1]]) & ~row_start[:-1])
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    first = np.searchsorted(starts, offsets)
    ids, counts = memory.encode(data, starts, ends)
    # Runs of spaces are merged by themselves, with the next word's own space if that stayed alone.
    same_row = ~row_start[ends]
    own_space = np.append(space[starts[1:]], False) & same_row if len(starts) else same_row
    runs = np.flatnonzero(in_run[starts] & ((ends - starts > 1) | own_space))
    if len(runs):
        at = np.concatenate([[0], np.cumsum(counts)])
        parts, done = [], 0
        for i in runs.tolist():
            takes_next = bool(own_space[i]) and ids[at[i + 1]] == model.space_id
            run = model.encode_run(int(ends[i] - starts[i]) + takes_next)
            parts += [ids[done:at[i]], np.array(run, np.int32)]
            done = at[i + 1] + takes_next
            counts[i] = len(run)
            counts[i + 1:i + 2] -= takes_next
        ids = np.concatenate([*parts, ids[done:]])
    total = np.concatenate([[0], np.cumsum(counts)])
    return ids, np.diff(total[first])


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids``: the piece ids of every text, one row per input row.

    Gives the ids that the SentencePiece library gives for the same model.  A null or
    empty text has no ids.  The driver reads ``model_file`` and sends the lookup
    arrays, which are as large as the vocabulary, with the tasks.
    """
    model = _model(model_file)
    texts = _texts(docs, id_col, text_col)
    return texts.mapInArrow(partial(_encode, model), f"doc_id {dict(texts.dtypes)['doc_id']}, ids array<int>")


def decode_pieces(encoded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``doc_id, ids, text``: the text of every list of piece ids; null ids give an empty text."""
    model = _model(model_file)
    rows = encoded.select(F.col(id_col).alias("doc_id"), F.col(ids_col).alias("ids"))
    return rows.mapInArrow(partial(_decode, model), f"doc_id {dict(rows.dtypes)['doc_id']}, ids array<int>, text string")


def encode_and_decode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids, text`` as ``decode_pieces`` gives them for encoded ``docs``, with one Python worker a task instead of two."""
    model = _model(model_file)
    texts = _texts(docs, id_col, text_col)
    return texts.mapInArrow(
        lambda batches: _decode(model, _encode(model, batches)), f"doc_id {dict(texts.dtypes)['doc_id']}, ids array<int>, text string")


def _model(model_file: str) -> PieceModel:
    with open(model_file, "rb") as f:
        return PieceModel(f.read())


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), F.replace(F.col(text_col), F.lit(_SPACE), F.lit(" ")).alias("body"))


def _encode(model: PieceModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    memory = _WordMemory.of(model)
    for part, data, offsets in text_slices(batches, "body"):
        ids, counts = _encode_slice(memory, data, offsets)
        yield pa.RecordBatch.from_arrays([part.column(0), list_array(pa.array(ids), counts)], names=["doc_id", "ids"])


def _decode(model: PieceModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
            column = part.column(1)
            counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
            text = model.decode(column.flatten().to_numpy(zero_copy_only=False), counts)
            yield pa.RecordBatch.from_arrays([part.column(0), column, text], names=["doc_id", "ids", "text"])
