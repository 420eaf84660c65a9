"""Sampled SentencePiece segmentations, reproducible by row key, and lossless decoding.

A word's lattice holds every way to spell it in pieces. Forward filtering sums the weight of all paths to each
position; backward sampling then draws pieces from the end of the word, each by its share of that weight. A piece that
the vocabulary lacks is spelled in byte pieces. Random numbers depend on the row key, the word's place and the step, so
a row gets the same pieces on every run and machine.

Words are cut only before spaces: a run of spaces and what follows it up to the next one are a word, however long. Nothing is normalised: decoding returns the
text byte for byte. The distinct words of a slice of texts are filtered together in numpy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.textbytes import mix, text_slices

#: The least weight of a piece, and that of byte pieces.
LEAST = 3e-6

_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.full(48, _STEP)
_POWERS[0] = 1
np.multiply.accumulate(_POWERS, out=_POWERS)


@dataclass(frozen=True)
class Vocabulary:
    """The bytes each id stands for (a space for the word mark), the weight of normal pieces, and the 256 byte pieces."""

    spelled: tuple[bytes, ...]
    weights: tuple[float, ...]
    byte_ids: tuple[int, ...]

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Read a SentencePiece model with byte fallback.

        A unigram model's scores are log probabilities. A BPE model's scores are merge ranks, from 0 down in steps of
        one; Zipf's law turns a rank into a weight.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        spelled, scores, byte_ids = [b""] * size, {}, [-1] * 256
        for k in range(size):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                byte_ids[int(piece[3:5], 16)] = k
                spelled[k] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(k) or model.is_unknown(k) or model.is_unused(k)):
                scores[k] = model.get_score(k)
                spelled[k] = piece.replace("\u2581", " ").encode()
        if -1 in byte_ids:
            raise ValueError(f"{model_file} has no byte pieces, so some texts could not be spelled")
        ranked = all(score <= 0 and score == int(score) for score in scores.values())
        raw = np.array([(1 / (2 - scores[k]) if ranked else np.exp(scores[k])) if k in scores else 0.0 for k in range(size)])
        weights = np.where(raw > 0, np.maximum(raw / raw.sum(), LEAST), 0)
        return cls(tuple(spelled), tuple(weights.tolist()), tuple(byte_ids))


class _Trie:
    """All normal pieces as a byte trie: ``follow[node * 256 + byte]`` is the next node, 0 for none."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        steps: dict[int, int] = {}
        ends = {}
        for k, (piece, weight) in enumerate(zip(vocabulary.spelled, vocabulary.weights)):
            node = 0
            if weight:
                for byte in piece:
                    node = steps.setdefault(node * 256 + byte, len(steps) + 1)
                ends[node] = k
        self.follow = np.zeros((len(steps) + 1) * 256, np.int32)
        self.follow[list(steps)] = list(steps.values())
        self.piece = np.full(len(steps) + 1, -1, np.int32)
        self.piece[list(ends)] = list(ends.values())
        self.weights = np.array(vocabulary.weights)
        self.byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self.alone = self.piece[self.follow[:256]] >= 0
        self.alone[self.follow[:256] == 0] = False


_TRIES: dict[int, _Trie] = {}


def _trie(vocabulary: Vocabulary) -> _Trie:
    """This worker's trie, kept from task to task."""
    name = hash((vocabulary.spelled, vocabulary.weights))
    if name not in _TRIES:
        _TRIES.clear()
        _TRIES[name] = _Trie(vocabulary)
    return _TRIES[name]


class _Lattices:
    """Lattices of the distinct words of a slice, filtered forward together.

    Words lie from long to short, and nodes are numbered by position first: the nodes after ``t`` bytes of all words
    that are long enough follow one another. A node's edges start at ``heads``; ``upto`` cumulates their shares to 1.
    """

    def __init__(self, trie: _Trie, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        most = int(sizes[0])
        reach = np.append(np.searchsorted(-sizes, -np.arange(most + 1), side="right"), 0)  # words of at least t bytes
        nodes = np.append(0, np.cumsum(reach))
        text = np.concatenate([data[starts[: reach[t + 1]] + t] for t in range(most)])
        at = np.repeat(np.arange(most), reach[1 : most + 1])
        before = np.append(0, np.cumsum(reach[1:]))
        word = np.arange(len(text)) - before[at]
        lone = ~trie.alone[text]
        edges = [(nodes[at[lone]] + word[lone], nodes[at[lone] + 1] + word[lone], trie.byte_ids[text[lone]])]
        state, length = np.zeros(len(text), np.int64), 0
        while len(at):
            state = trie.follow[state * 256 + text[before[at + length] + word]]
            length += 1
            known = state > 0
            at, word, state = at[known], word[known], state[known].astype(np.int64)
            piece = trie.piece[state]
            whole = piece >= 0
            edges.append((nodes[at[whole]] + word[whole], nodes[at[whole] + length] + word[whole], piece[whole]))
            more = word < reach[np.minimum(at + length + 1, most + 1)]
            at, word, state = at[more], word[more], state[more]
        sources, targets, pieces = (np.concatenate(x) for x in zip(*edges))
        order = np.argsort(targets, kind="stable")
        self.sources, self.pieces, targets = sources[order], pieces[order], targets[order]
        weights = np.maximum(trie.weights[self.pieces], LEAST)
        heads = np.flatnonzero(np.append(True, targets[1:] != targets[:-1]))  # every node but the first ones has edges
        bounds = np.append(heads, len(targets))
        # Sums of long words leave the range of doubles, so each has a power of two of its own.
        sums, powers = np.ones(nodes[-1]), np.zeros(nodes[-1], np.int64)
        shares = np.empty(len(targets))
        for t in range(1, most + 1):
            first, last = nodes[t] - reach[0], nodes[t + 1] - reach[0]
            low, high = bounds[first], bounds[last]
            begins, source = heads[first:last] - low, self.sources[low:high]
            target = targets[low:high] - nodes[t]
            power = np.maximum.reduceat(powers[source], begins)
            share = np.ldexp(sums[source] * weights[low:high], powers[source] - power[target])
            total = np.add.reduceat(share, begins)
            shares[low:high] = share / total[target]
            sums[nodes[t] : nodes[t + 1]], more = np.frexp(total)
            powers[nodes[t] : nodes[t + 1]] = power + more
        upto = np.cumsum(shares)
        self.upto = upto - np.repeat(upto[heads] - shares[heads], np.diff(bounds))
        self.upto[bounds[1:] - 1] = 1.0
        self.heads = np.append(np.zeros(reach[0], np.int64), heads)
        self.ends = nodes[sizes] + np.arange(len(sizes))
        self.words = reach[0]

    def sample(self, words: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward sampling of all occurrences at once: their pieces in order, and how many each has."""
        counts = np.zeros(len(words), np.int64)
        at, left, steps = self.ends[words], np.arange(len(words)), []
        while len(left):
            seeds = mix(seeds + np.uint64(1))
            draws, edges = (seeds >> np.uint64(32)) * 2.0**-32, self.heads[at]
            beyond = np.flatnonzero(self.upto[edges] <= draws)
            while len(beyond):
                edges[beyond] += 1
                beyond = beyond[self.upto[edges[beyond]] <= draws[beyond]]
            steps.append((left, self.pieces[edges]))
            counts[left] += 1
            at = self.sources[edges]
            open_ = at >= self.words
            left, at, seeds = left[open_], at[open_], seeds[open_]
        last = np.cumsum(counts) - 1
        pieces = np.empty(int(counts.sum()), np.int32)
        for k, (left, drawn) in enumerate(steps):
            pieces[last[left] - k] = drawn
        return pieces, counts


def _segment(trie: _Trie, data: np.ndarray, bounds: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sample the pieces of a slice's texts: all ids, and where each text's begin."""
    filled = np.flatnonzero(np.diff(bounds))
    if not len(filled):
        return np.empty(0, np.int32), np.zeros(len(bounds), np.int32)
    data = np.insert(data, bounds[filled], 0x20)  # a text's first word starts like any other
    heads = bounds[filled] + np.arange(len(filled))
    begins = data == 0x20
    begins[1:] &= data[:-1] != 0x20
    begins[heads] = True
    starts = np.flatnonzero(begins)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    sizes = np.diff(np.append(starts, len(data)))
    codes = _CODES[data]
    far = np.flatnonzero(place >= len(_POWERS))
    codes[far] = mix(codes[far] + place[far].astype(np.uint64) * _STEP)
    place[far] = 0
    names = np.add.reduceat(codes * _POWERS[place], starts)
    _, first, which = np.unique(names, return_index=True, return_inverse=True)
    order = np.argsort(-sizes[first], kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    lattices = _Lattices(trie, data, starts[first[order]], sizes[first[order]])
    from_text = np.searchsorted(starts, heads)
    per_text = np.diff(np.append(from_text, len(starts)))
    seeds = np.repeat(keys[filled], per_text) + (np.arange(len(starts)) - np.repeat(from_text, per_text)).astype(np.uint64)
    pieces, counts = lattices.sample(rank[which], mix(seeds))
    totals = np.zeros(len(bounds), np.int64)
    totals[filled + 1] = np.add.reduceat(counts, from_text)
    return pieces, np.cumsum(totals).astype(np.int32)


def spell(pieces: np.ndarray, table: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes that a run of piece ids stands for; ``table`` holds all pieces' bytes, one after another."""
    lengths = sizes[pieces]
    before = np.cumsum(lengths) - lengths
    return table[np.arange(int(lengths.sum())) + np.repeat(starts[pieces] - before, lengths)]


def _tables(vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(x) for x in vocabulary.spelled])
    return np.frombuffer(b"".join(vocabulary.spelled), np.uint8), np.cumsum(sizes) - sizes, sizes


def _restored(pieces: np.ndarray, begins: np.ndarray, data: np.ndarray, bounds: np.ndarray, tables: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """Whether each text of a slice comes back from its pieces."""
    text = spell(pieces, *tables)
    lengths = np.append(0, np.cumsum(tables[2][pieces]))[begins]
    filled = np.flatnonzero(np.diff(begins))
    same = np.diff(lengths) == np.diff(bounds) + (np.diff(begins) > 0)
    if same.all():
        differs = np.delete(text, lengths[filled]) != data
        same[filled] = ~np.logical_or.reduceat(differs, bounds[filled]) if len(filled) else True
    return same


def encode(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text: Column | str = "text", seed: int = 0) -> DataFrame:
    """Sample a segmentation of every whole text: the id, ``pieces`` (ids), ``n_pieces`` and ``lossless``.

    Each task decodes what it has encoded; ``lossless`` says whether that gave the text again, byte for byte.
    Null and empty texts have no pieces. The row key is the id; rows without one share the key 0. Rows that share an
    id and a text get the same pieces.
    """
    text = F.col(text) if isinstance(text, str) else text

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, tables = _trie(vocabulary), _tables(vocabulary)
        for batch in batches:
            keys = mix(batch.column(0).fill_null(0).to_numpy(zero_copy_only=False).astype(np.uint64) + np.uint64(seed))
            for first, last, data, bounds in text_slices(batch.column(1)):
                pieces, begins = _segment(trie, data, bounds, keys[first:last])
                same = _restored(pieces, begins, data, bounds, tables)
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], pa.ListArray.from_arrays(begins, pieces), pa.array(np.diff(begins)), pa.array(same)], names=["id", "pieces", "n_pieces", "lossless"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    return rows.mapInArrow(run, "id long, pieces array<int>, n_pieces int, lossless boolean").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id") -> DataFrame:
    """Turn ``pieces`` back into text: the id and ``text``. No pieces (or null) give an empty text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _tables(vocabulary)
        for batch in batches:
            rows = batch.column(1)
            texts = [spell(rows[k].values.to_numpy(), *tables)[1:].tobytes().decode() if rows[k].is_valid and len(rows[k]) else "" for k in range(len(rows))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["id", "text"])

    return encoded.select(F.col(id_col).alias("id"), "pieces").mapInArrow(run, "id long, text string").withColumnRenamed("id", id_col)
