"""SentencePiece encoding and decoding by a lattice of pieces.

A text's spaces become ``▁`` and one is put before it. It is cut wherever no piece goes
on, and each distinct stretch is encoded once: all its parts that are pieces make up its
lattice. Models trained with merges join the best scored neighbours first, so the best
sum of scores isn't their encoding. Instead, a way through the lattice may only use
pieces that the merges leave whole, and neighbours that they leave apart; just one such
way reaches each place. Characters without a piece become their bytes' pieces.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import SpanHashes, Stored, runs, slices, table, utf8
from .tokens import tokenizer_path

SPACE = "▁"
#: Stands between stretches; no text in UTF-8 has this byte.
END = 0xFF


def _pieces(model: str) -> list[tuple[int, str | None, int | None, float, str]]:
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = []
    for i in range(sp.get_piece_size()):
        text = sp.id_to_piece(i)
        if sp.is_byte(i):
            rows.append((i, None, int(text[3:5], 16), 0.0, text[3:5]))
        elif not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
            rows.append((i, text, None, sp.get_score(i), text.encode().hex().upper()))
    if sum(r[2] is not None for r in rows) != 256 or not any(r[1] == SPACE for r in rows):
        raise ValueError("the model has no pieces for bytes or none for a space")
    return rows


def pieces(spark: SparkSession, model: str) -> DataFrame:
    """The model's pieces: ``id``, ``piece`` (null for bytes), ``byte``, ``score`` and ``hex``, the bytes it stands for.

    Raises ValueError for a model that has no pieces for bytes or for a space.
    """
    return spark.createDataFrame(_pieces(model), "id int, piece string, byte int, score double, hex string")


class Lattice:
    """Encodes stretches of text by the pieces of a model trained with merges.

    Pieces are numbered from 1 in the order in which merges make them, single characters
    first; 0 is a character without a piece. At most about ``most`` stretches are remembered
    between calls; then it starts anew, so memory is bounded.
    """

    def __init__(self, rows: list[tuple[int, str | None, int | None, float, str]], most: int = 1_000_000):
        plain = sorted((r for r in rows if r[1] is not None), key=lambda r: (len(r[1]) > 1, -r[3], r[0]))
        texts = [r[1].replace(SPACE, " ") for r in plain]
        self.ids = np.array([0] + [r[0] for r in plain], np.int32)
        self.of_byte = np.array([r[0] for r in sorted((r for r in rows if r[2] is not None), key=lambda r: r[2])], np.int32)
        self.singles, self.most = sum(len(t) == 1 for t in texts), most
        self._learn_merges(texts)
        self._grow_tree([t.encode() for t in texts])
        self._forget()

    def _learn_merges(self, texts: list[str]) -> None:
        """Finds the two parts that the merges join last in each piece; pieces without such parts never come about."""
        number = {t: k for k, t in enumerate(texts, 1)}
        self.left, self.right = np.arange(len(texts) + 1), np.arange(len(texts) + 1)
        self.whole = np.arange(len(texts) + 1) <= self.singles
        self.pairs, self.made = np.array([2**62]), np.array([2**62])
        for size in range(2, max(map(len, texts)) + 1):
            found = [(number[t[:i]], number[t[i:]], number[t]) for t in texts if len(t) == size for i in range(1, size) if t[:i] in number and t[i:] in number]
            a, b, c = np.array(found, np.int64).reshape(-1, 3).T
            parts = self.whole[a] & self.whole[b]
            a, b, c = a[parts], b[parts], c[parts]
            stay = self.apart(a, b)
            a, b, c = a[stay], b[stay], c[stay]
            if (np.maximum(a, b) > c).any():
                raise ValueError("a piece scores higher than its parts")
            self.left[c], self.right[c], self.whole[c] = a, b, True
            pairs, made = np.append(self.pairs, a * len(self.ids) + b), np.append(self.made, c)
            order = np.argsort(pairs)
            self.pairs, self.made = pairs[order], made[order]

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the merges cut the joined text of whole pieces ``a`` and ``b`` into just these two.

        Undoes the merges within both, the latest first, and looks each time for an earlier one across their border.
        """
        out = np.ones(len(a), bool)
        at = np.flatnonzero((a > 0) & (b > 0))
        a, b, limit = a[at], b[at], np.full(len(at), 2**62)
        while len(at):
            key = a * len(self.ids) + b
            place = np.searchsorted(self.pairs, key)
            joined = (self.pairs[place] == key) & (self.made[place] < limit)
            out[at[joined]] = False
            go = ~joined & (np.maximum(a, b) > self.singles)
            at, a, b = at[go], a[go], b[go]
            later = a > b
            limit = np.where(later, a, b + 1)  # of equal merges the left one comes first
            a, b = np.where(later, self.right[a], a), np.where(later, b, self.left[b])
        return out

    def _grow_tree(self, texts: list[bytes]) -> None:
        """Numbers the beginnings of all pieces, those that go on first, with the next one for each byte."""
        longer = {t[:i] for t in texts for i in range(len(t))}
        state = {t: k for k, t in enumerate(sorted(longer, key=len))}
        self.inner = len(state)
        for t in texts:
            state.setdefault(t, len(state))
        self.next, self.piece = np.zeros(self.inner * 256, np.int32), np.zeros(len(state), np.int64)
        for t, k in state.items():
            if t:
                self.next[state[t[:-1]] * 256 + t[-1]] = k
        self.piece[[state[t] for t in texts]] = np.where(self.whole[1:], np.arange(1, len(texts) + 1), 0)
        self.goes_on = np.zeros((256, 256), bool)  # whether some piece has these two bytes side by side
        for t in texts:
            self.goes_on[list(t[:-1]), list(t[1:])] = True

    def _forget(self) -> None:
        self.known, self.at, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.held = np.zeros(0, np.int32)

    def best(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the stretches that begin at ``starts``, each with END behind it, and how many each has."""
        ends = np.append(starts[1:], len(data)) - 1
        first = np.flatnonzero((data & 0xC0 != 0x80) & (data != END))
        after = np.append(first[1:], len(data))
        after = np.where(data[np.minimum(after, len(data)) - 1] == END, after - 1, after)
        begins, stops, found = [], [], []
        at, state, n = first, np.zeros(len(first), np.int32), 0
        alone = np.ones(len(data), bool)  # characters without a piece
        while len(at):
            state = self.next[state * 256 + data[at + n]]
            n += 1
            piece = self.piece[state]
            hit = piece > 0
            begins.append(at[hit])
            stops.append(at[hit] + n)
            found.append(piece[hit])
            alone[at[hit & (piece <= self.singles)]] = False
            go = (state > 0) & (state < self.inner)
            at, state = at[go], state[go]
        odd = alone[first]
        begins, stops, found = np.concatenate([*begins, first[odd]]), np.concatenate([*stops, after[odd]]), np.concatenate([*found, np.zeros(odd.sum(), np.int64)])
        depth = stops - np.repeat(starts, ends - starts + 1)[begins]
        order = np.argsort(depth, kind="stable")
        begins, stops, found = begins[order], stops[order], found[order]
        last, origin = np.full(len(data), -1), np.zeros(len(data), np.int64)
        last[starts] = 0
        cuts = np.flatnonzero(np.diff(depth[order], prepend=-1, append=-1))
        for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            before = last[begins[i:j]]
            fits = (before >= 0) & self.apart(before, found[i:j])
            to = stops[i:j][fits]
            last[to], origin[to] = found[i:j][fits], begins[i:j][fits]
        used, at = np.zeros(len(data), bool), ends
        begin = starts
        while len(at):
            used[at] = True
            at = origin[at]
            go = at > begin
            at, begin = at[go], begin[go]
        used = np.flatnonzero(used)
        piece, begin = last[used], origin[used]
        size = np.where(piece > 0, 1, used - begin)
        ids = np.repeat(self.ids[piece], size)
        in_bytes = np.repeat(piece == 0, size)
        ids[in_bytes] = self.of_byte[data[(np.repeat(begin, size) + runs(size))[in_bytes]]]
        return ids, np.diff(np.append(0, np.cumsum(size))[np.append(0, np.searchsorted(used, ends, "right"))])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each has."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        begins = np.append(True, ~self.goes_on[data[:-1], data[1:]] & (data[1:] & 0xC0 != 0x80))
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        hashes, first, codes = np.unique(SpanHashes(data).of(starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > self.most:
            self._forget()
        place = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[place] != hashes) if len(self.known) else np.arange(len(hashes))
        if len(new):
            begin, size = starts[first[new]], (ends - starts)[first[new]] + 1
            own = np.append(data, np.uint8(END))[np.repeat(begin, size) + runs(size)]
            own[np.cumsum(size) - 1] = END
            ids, lengths = self.best(own, np.cumsum(size) - size)
            self.at = np.insert(self.at, place[new], len(self.held) + np.cumsum(lengths) - lengths)
            self.lengths = np.insert(self.lengths, place[new], lengths)
            self.known = np.insert(self.known, place[new], hashes[new])
            self.held = np.append(self.held, ids)
            place = np.searchsorted(self.known, hashes)
        lengths = self.lengths[place][codes]
        ids = self.held[np.repeat(self.at[place][codes], lengths) + runs(lengths)]
        return ids, np.diff(np.append(0, np.cumsum(lengths))[np.searchsorted(starts, offsets)])


def encoder(model: str, run: Stored) -> Callable[[Column], Column]:
    """A function from a column of texts to their ids; null and empty texts have none."""
    shared = run.spark.sparkContext.broadcast(Lattice(_pieces(model)))

    def encoded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        plain = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
        return shared.value.encode(*utf8(pc.if_else(pc.equal(plain, ""), plain, pc.binary_join_element_wise(" ", plain, ""))))

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        found = [encoded(texts.slice(a, b - a)) for a, b in slices(utf8(texts)[1], 1_000_000)]
        lengths = np.concatenate([np.zeros(1, np.int64), *(n for _, n in found)])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), np.concatenate([np.zeros(0, np.int32), *(i for i, _ in found)]))

    return ids


def decoder(table_of_pieces: DataFrame) -> Callable[[Column], Column]:
    """A function from a column of ids to their text: the pieces' bytes, with ``▁`` as spaces. Other ids stand for nothing."""
    known = {r.id: bytes.fromhex(r.hex).replace(SPACE.encode(), b" ") for r in table_of_pieces.select("id", "hex").collect()}
    texts = [known.get(i, b"") for i in range(max(known) + 2)]
    data, sizes = np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts])
    at = np.cumsum(sizes) - sizes

    def decoded(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        ids = np.minimum(ids.astype(np.uint32), len(sizes) - 1)
        lengths = sizes[ids]
        out = data[np.repeat(at[ids], lengths) + runs(lengths)]
        ends = np.append(0, np.cumsum(lengths))[offsets].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(ends), pa.py_buffer(out)]).cast(pa.string())

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        ids = column.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        offsets = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)))
        return pa.concat_arrays([pa.array([], pa.string()), *(decoded(ids[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]) for a, b in slices(offsets, 500_000))])

    return text


def encode(docs: DataFrame, model: str, run: Stored) -> DataFrame:
    """``doc_id`` and ``ids`` of every text of ``docs`` (doc_id, text); null and empty texts have no ids."""
    return docs.select("doc_id", encoder(model, run)("text").alias("ids"))


def decode(encoded: DataFrame, key: str, table_of_pieces: DataFrame) -> DataFrame:
    """``key`` and ``text`` of every row with ``ids``; a text begins with the space put before it."""
    return encoded.select(key, decoder(table_of_pieces)("ids").alias("text"))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ids of every document, and whether they decode to its text."""
    docs, model = table(spark, tables, "documents"), tokenizer_path("piece_bpe_32k.model")
    ids = docs.select("doc_id", "text", encoder(model, Stored(spark, "pieces"))("text").alias("ids"))
    decoded = ids.withColumn("decoded", decoder(pieces(spark, model))("ids"))
    text = F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", "ids", (F.col("decoded") == F.when(text != "", F.concat(F.lit(" "), text)).otherwise("")).alias("restored"))
