"""Split texts into SentencePiece pieces: the n most likely ways, and back to text.

The pieces that fit somewhere in a text form a lattice. A forward Viterbi pass finds the
best score up to each place. Going backward from the end, the score so far plus the forward
score of the place reached is then exactly the best that can still come of it, so an A*
search finds complete segmentations in order of their score, the best one first.

The lattice falls apart wherever no piece holds two neighbouring bytes. These stretches
are segmented once each, and the n best ways of a text are put together from theirs: all
but n - 1 stretches, those with the closest second choice, keep their best way. Short
stretches are segmented many at a time, with the n best scores up to each place; the search
is left to long ones, to characters that are no piece, and to ways with equal scores.

Models of the BPE kind order their pieces by rank and have no probabilities. These are
estimated from the texts: the model's own encoder splits all words, and a piece's share of
the pieces used is its probability. One further use is spread over all pieces as 1 / rank,
so that unused ones can occur too. Scores are whole micro-nats, so that ties are exact. A
character that is no piece is written as its bytes.

Defined cases: a null or empty text has no pieces and one way with score 0; white space is
kept, also at the ends, and decoding gives back the exact text; repeated rows are encoded
alike; an empty table gives no rows.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import insort
from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.frames import spare
from feedhouse.llm.wordarrays import PerWord, Words, blocks, kept_in_worker, text_bytes
from feedhouse.shipping import ship_by_value

CHANGES = "array<struct<at:int,drop:int,ids:array<int>>>"
WAYS = f"struct<ids:array<int>,score:double,exact:boolean,others:array<struct<score:double,changes:{CHANGES}>>>"
MICRO = 1_000_000
REMEMBERED = 300_000  # stretches whose ways a worker keeps
SHORT = 32  # bytes of a stretch that is segmented together with others
TOGETHER = 20_000  # stretches segmented at a time
NO_WAY = -1 << 62


class Vocabulary:
    """Pieces by text, with a space for the model's space mark: id and score."""

    def __init__(self, model: bytes, uses: np.ndarray | None = None):
        """uses: how often each piece is used, by id."""
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = sp.get_piece_size()
        uses = np.zeros(n) if uses is None else uses
        harmonic, total = sum(1 / r for r in range(1, n + 1)), float(uses.sum()) + 1
        self.rare = round(MICRO * log(1 / n / harmonic / total))
        self.steps, self.bytes, self.text = {}, {}, [b""] * n
        joins = np.zeros((256, 256), bool)
        for i in range(n):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.text[i] = bytes([int(piece[3:5], 16)])
                self.bytes[self.text[i][0]] = i
            elif not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
                piece = piece.replace("▁", " ")
                share = (float(uses[i]) + 1 / (1 - sp.get_score(i)) / harmonic) / total
                self.steps[piece] = (i,), round(MICRO * log(share))
                self.text[i] = piece.encode()
                for a, b in zip(self.text[i], self.text[i][1:]):
                    joins[a, b] = True
        joins[:, 0x80:0xC0] = True  # never cut inside a character
        self.joins = joins.ravel()
        for piece in list(self.steps):
            for end in range(1, len(piece)):
                self.steps.setdefault(piece[:end], None)
            self.steps[piece[0]] = self.steps[piece[0]] or self.as_bytes(piece[0])
        self.size = np.array([len(t) for t in self.text])
        self.begin = np.cumsum(self.size) - self.size
        self.letters = np.frombuffer(b"".join(self.text), np.uint8)
        self.plant()

    def plant(self) -> None:
        """Lay out the beginnings of all pieces as a tree, so that many places are looked up at once.

        A branch is its parent's number * 256 + its byte; of each: the piece that ends there, or -1.
        """
        branches, piece = {}, [-1]
        self.own = np.zeros(len(self.text), np.int64)
        for text, step in self.steps.items():
            if step and len(step[0]) == 1:
                (i,), self.own[i] = step
                node = 0
                for byte in text.encode():
                    node = branches.setdefault(node * 256 + byte, len(branches) + 1)
                    if node == len(piece):
                        piece.append(-1)
                piece[node] = i
        self.branches, self.piece = pd.Index(np.fromiter(branches, np.int64, len(branches))), np.array(piece)

    def fitting(self, data: np.ndarray, until: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces fit into the data, and which; a piece that starts at i ends at until[i] or before."""
        start, node, size = np.arange(len(data)), np.zeros(len(data), np.int64), 0
        starts, pieces = [start[:0]], [start[:0]]
        while len(start):
            node = self.branches.get_indexer(node * 256 + data[start + size]) + 1
            size += 1
            piece = self.piece[node]
            starts.append(start[piece >= 0])
            pieces.append(piece[piece >= 0])
            on = (node > 0) & (start + size < until[start])
            start, node = start[on], node[on]
        return np.concatenate(starts), np.concatenate(pieces)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The UTF-8 bytes of the pieces."""
        size = self.size[ids]
        ends = np.cumsum(size)
        return self.letters[np.arange(ends[-1] if len(ids) else 0) + np.repeat(self.begin[ids] - (ends - size), size)]

    def as_bytes(self, character: str) -> tuple[tuple[int, ...], int]:
        raw = character.encode()
        return tuple(self.bytes[b] for b in raw), self.rare * len(raw)

    def lattice(self, text: str) -> tuple[int, list[list[tuple[int, int, int, tuple[int, ...]]]]]:
        """The best score of the text, and the pieces that end at each place.

        Of each piece: the best score of a way that ends with it, where it starts, its own score, its ids.
        """
        size, steps = len(text), self.steps
        forward, ending = [0] + [-1 << 62] * size, [[] for _ in range(size + 1)]
        for start in range(size):
            so_far, first = forward[start], text[start]
            if first not in steps:
                steps[first] = self.as_bytes(first)
            for end in range(start + 1, size + 1):
                step = steps.get(text[start:end], 0)
                if step:
                    ids, own = step
                    reached = so_far + own
                    ending[end].append((reached, start, own, ids))
                    if reached > forward[end]:
                        forward[end] = reached
                elif step == 0:  # no piece begins like this
                    break
        return forward[size], ending


def best_ways(vocabulary: Vocabulary, text: str, n: int) -> list[tuple[int, tuple[int, ...]]]:
    """The n segmentations with the highest score, best first.

    Each entry of the queue stands for at least one segmentation with exactly its score,
    so only as many entries are kept as ways are still wanted.
    """
    best, ending = vocabulary.lattice(text)
    ways, order = [], 0
    queue = [(-best, len(text), 0, 0, None)]
    while queue:
        _, place, _, score, rest = queue.pop(0)
        if not place:
            ids = []
            while rest:
                ids += rest[0]
                rest = rest[1]
            ways.append((score, tuple(ids)))
            continue
        wanted = n - len(ways)
        for reached, start, own, ids in ending[place]:
            total = -(reached + score)
            if len(queue) < wanted or total < queue[-1][0]:
                order += 1
                insort(queue, (total, start, order, score + own, (ids, rest)))
                del queue[wanted:]
    return ways


def ranges(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers begin[i], begin[i] + 1, ... of each i, count[i] of them, one after the other."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - (ends - count), count)


def best_ways_together(vocabulary: Vocabulary, texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The n best segmentations of many short texts, as best_ways gives them.

    Returns which texts are left to best_ways, and of the others' ways, n a text: the scores
    (NO_WAY where there are fewer), how many ids each has, and all ids. One more way than
    wanted is followed, to see whether the last one has an equal.
    """
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts), np.uint8)
    end = np.cumsum(size)
    text_of = np.repeat(np.arange(len(texts)), size)
    start, piece = vocabulary.fitting(data, end[text_of])
    length = vocabulary.size[piece]

    # A character that is no piece has other ids than one.
    letter = np.where(data < 0x80, 1, np.where(data < 0xE0, 2, np.where(data < 0xF0, 3, 4)))
    known = (data & 0xC0) == 0x80
    known[start[length == letter[start]]] = True
    left = np.bincount(text_of[~known], minlength=len(texts)) > 0

    # best[r, place]: the score of the r-th best way up to there, then its last piece and the rank of the way before it.
    follow = n + 1
    rank_bits = follow.bit_length()
    bits = rank_bits + len(vocabulary.text).bit_length()
    begin = end - size + np.arange(len(texts))  # each text has one place more than bytes
    best = np.full((follow, len(data) + len(texts)), NO_WAY)
    best[0, begin] = 0
    offset = start - (end - size)[text_of[start]]
    group = offset * (int(length.max(initial=0)) + 1) + length  # no two of a group end at the same place
    order = np.argsort(group.astype(np.int32), kind="stable")
    cuts = np.flatnonzero(np.diff(group[order])) + 1
    source = (start + text_of[start])[order]
    target, own, last = source + length[order], vocabulary.own[piece[order]] << bits, piece[order] << rank_bits
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(order)]):
        so_far, reached = best[:, source[a:b]], best[:, target[a:b]]
        for rank in range(follow):
            way = (so_far[rank] >> bits << bits) + own[a:b] + (last[a:b] + rank)
            for r in range(rank, follow):
                better = np.maximum(reached[r], way)
                way = np.minimum(reached[r], way)
                reached[r] = better
        best[:, target[a:b]] = reached

    final = best[:, begin + size] >> bits
    final[final < NO_WAY >> bits + 1] = NO_WAY
    left |= ((final[1:] == final[:-1]) & (final[1:] > NO_WAY)).any(axis=0)
    scores = final[:n, ~left].T.ravel()
    place, stop = np.repeat((begin + size)[~left], n), np.repeat(begin[~left], n)
    rank = np.tile(np.arange(n), len(place) // n)
    place = np.where(scores > NO_WAY, place, stop)
    count, backward, walking = np.zeros(len(place), np.int64), [], np.flatnonzero(place > stop)
    while len(walking):
        way = best[rank[walking], place[walking]]
        ids = (way & (1 << bits) - 1) >> rank_bits
        backward.append((walking, ids))
        count[walking] += 1
        rank[walking] = way & (1 << rank_bits) - 1
        place[walking] -= vocabulary.size[ids]
        walking = walking[place[walking] > stop[walking]]
    ends = np.cumsum(count)
    out = np.zeros(ends[-1] if len(ends) else 0, np.int32)
    for step, (ways, ids) in enumerate(backward, 1):
        out[ends[ways] - step] = ids
    return left, scores, count, out


class Stretches(Words):
    """Texts, each led by a space, cut where no piece reaches across."""

    def __init__(self, texts: pa.Array, vocabulary: Vocabulary):
        data, at = text_bytes(texts)
        full = np.diff(at) > 0
        self.data = np.insert(data, at[:-1][full], 32)
        self.at = at + np.concatenate([[0], np.cumsum(full)])
        begins = np.ones(len(self.data), bool)
        begins[1:] = ~vocabulary.joins[self.data[:-1].astype(np.int64) * 256 + self.data[1:]]
        begins[self.at[:-1][full]] = True
        self.start = np.flatnonzero(begins)
        self.end = np.append(self.start[1:], len(self.data))[:len(self.start)]
        self.first = np.searchsorted(self.start, self.at)


class Segmenter(PerWord):
    """The n best ways of stretches; of each the best one's ids, led by the stretch's number in the lists."""

    def __init__(self, vocabulary: Vocabulary, n: int):
        self.vocabulary, self.n = vocabulary, n
        super().__init__(None, most=REMEMBERED)

    def forget(self) -> None:
        super().forget()
        self.scores, self.gaps = array("q"), array("d")
        # Of the other ways, n - 1 a stretch: what they lose to the best one (-1: no such way), their ids, where these end.
        self.losses, self.ids, self.ends = array("q"), array("i"), array("q", [0])

    def numbers(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        parts = [self.segment(words[i:i + TOGETHER]) for i in range(0, len(words), TOGETHER)]
        return np.concatenate([flat for flat, _ in parts]), np.concatenate([count for _, count in parts])

    def segment(self, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        n = self.n
        left = np.fromiter((len(s) > SHORT for s in stretches), bool, len(stretches))
        short = np.flatnonzero(~left)
        more, scores, count, ids = best_ways_together(self.vocabulary, [stretches[i] for i in short], n)
        left[short[more]] = True
        alone = [best_ways(self.vocabulary, stretches[i].decode(), n) for i in np.flatnonzero(left)]
        alone = [way for ways in alone for way in ways + [(NO_WAY, ())] * (n - len(ways))]
        order = np.argsort(np.concatenate([np.flatnonzero(~left), np.flatnonzero(left)]))
        scores = np.concatenate([scores, np.array([s for s, _ in alone], np.int64)]).reshape(-1, n)[order]
        count = np.concatenate([count, np.array([len(i) for _, i in alone], np.int64)])
        ids = np.concatenate([ids, np.array([i for _, way in alone for i in way], np.int32)])
        begin = (np.cumsum(count) - count).reshape(-1, n)[order]
        count = count.reshape(-1, n)[order]

        losses = np.where(scores[:, 1:] > NO_WAY, scores[:, :1] - scores[:, 1:], -1)
        first = len(self.scores)
        self.scores.frombytes(scores[:, 0].tobytes())
        self.gaps.frombytes((np.where(losses[:, 0] < 0, np.inf, losses[:, 0]) if n > 1 else np.full(len(order), np.inf)).tobytes())
        self.losses.frombytes(losses.tobytes())
        self.ends.frombytes((self.ends[-1] + np.cumsum(count[:, 1:])).tobytes())
        self.ids.frombytes(ids[ranges(begin[:, 1:].ravel(), count[:, 1:].ravel())].tobytes())
        best = ids[ranges(begin[:, 0], count[:, 0])]
        return np.insert(best, np.cumsum(count[:, 0]) - count[:, 0], np.arange(first, first + len(order))), count[:, 0] + 1

    def others(self, number: int) -> list[tuple[int, list[int]]]:
        """The other ways of a stretch: what each loses to the best one, and its ids."""
        ways = range(number * (self.n - 1), (number + 1) * (self.n - 1))
        return [(self.losses[w], self.ids[self.ends[w]:self.ends[w + 1]].tolist()) for w in ways if self.losses[w] >= 0]

    def alternatives(self, numbers: np.ndarray, gaps: np.ndarray, count: np.ndarray, total: int) -> list[dict]:
        """The other best ways of a text whose stretches have these numbers, gaps and piece counts."""
        close = np.flatnonzero(np.isfinite(gaps))
        if len(close) > self.n - 1:
            close = close[np.argpartition(gaps[close], self.n - 2)[:self.n - 1]] if self.n > 1 else close[:0]
        sums = [(0, ())]
        for place in sorted(close.tolist()):
            choices = [(loss, (place, ids)) for loss, ids in self.others(int(numbers[place]))]
            sums += [(loss + more, (*chosen, change)) for loss, chosen in sums for more, change in choices]
            sums = sorted(sums, key=lambda s: s[0])[:self.n]
        before = lambda place: int(count[:place].sum())
        return [{"score": (total - loss) / MICRO,
                 "changes": [{"at": before(place), "drop": int(count[place]), "ids": ids} for place, ids in chosen]}
                for loss, chosen in sums[1:]]


def worker_slot(model: bytes) -> str:
    """Where a worker keeps what it has learned for a model: first to count pieces, then to segment."""
    return f"pieces_{zlib.crc32(model):x}"


def piece_uses(docs: DataFrame, text: str, model: bytes) -> np.ndarray:
    """How often the model's own encoder uses each piece in the words of all texts, by id."""
    def learner() -> PerWord:
        import sentencepiece

        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        return PerWord(lambda words: own.encode([w.decode() for w in words], num_threads=1), most=REMEMBERED)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        per_word, uses = kept_in_worker(worker_slot(model), learner, "uses"), np.zeros(1, np.int64)
        for batch in batches:
            for part in blocks(batch, "text"):
                more = per_word.totals(Words(part.column("text")), len(uses))
                more[:len(uses)] += uses
                uses = more
        used = np.flatnonzero(uses)
        yield pa.RecordBatch.from_pydict({"id": used.astype(np.int32), "n": uses[used]})

    import sentencepiece

    uses = np.zeros(sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size())
    for row in docs.select(F.col(text).alias("text")).mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        uses[row["id"]] = row["n"]
    return uses


def texts_kept(decoded: np.ndarray, size: np.ndarray, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether each text, at data[at[i]:at[i + 1]], equals its part of decoded, which has this size."""
    if len(decoded) == len(data) and (decoded == data).all():
        return np.ones(len(size), bool)
    ends = np.cumsum(size)
    return np.array([np.array_equal(decoded[e - s:e], data[a:b]) for e, s, a, b in zip(ends, size, at, at[1:])], bool)


def encoder(model: bytes, n: int, uses: np.ndarray | None = None):
    """A column function text -> ids of the best way, its score, whether decoding gives the text, and the other ways."""
    version = f"{n}_{zlib.crc32(b'' if uses is None else uses.tobytes()):x}"

    @F.arrow_udf(WAYS)
    def encode(texts: pa.Array) -> pa.Array:
        segmenter = kept_in_worker(worker_slot(model), lambda: Segmenter(Vocabulary(model, uses), n), version)
        ids, ends, scores, exact, others = [], [np.zeros(1, np.int64)], [], [], []
        for part in blocks(pa.record_batch([texts], ["text"]), "text"):
            cut = Stretches(part.column("text"), segmenter.vocabulary)
            flat, count = segmenter(cut)
            lead = np.cumsum(count) - count
            numbers, own = flat[lead], np.delete(flat, lead)
            pieces = count - 1
            ending = np.concatenate([[0], np.cumsum(pieces)])[cut.first]
            score, gap = np.asarray(segmenter.scores)[numbers], np.asarray(segmenter.gaps)[numbers]
            decoded = segmenter.vocabulary.decode(own)
            letters = np.concatenate([[0], np.cumsum(segmenter.vocabulary.size[own])])[ending]
            exact.append(texts_kept(decoded, np.diff(letters), cut.data, cut.at))
            for a, b in zip(cut.first[:-1], cut.first[1:], strict=True):
                total = int(score[a:b].sum())
                scores.append(total / MICRO)
                others.append(segmenter.alternatives(numbers[a:b], gap[a:b], pieces[a:b], total))
            ids.append(own)
            ends.append(ending[1:] + ends[-1][-1])
        listed = pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), pa.array(np.concatenate([*ids, np.zeros(0, np.int32)]), pa.int32()))
        change = pa.struct([("at", pa.int32()), ("drop", pa.int32()), ("ids", pa.list_(pa.int32()))])
        way = pa.struct([("score", pa.float64()), ("changes", pa.list_(change))])
        return pa.StructArray.from_arrays([listed, pa.array(scores, pa.float64()), pa.array(np.concatenate([*exact, np.zeros(0, bool)])), pa.array(others, pa.list_(way))],
                                          ["ids", "score", "exact", "others"])

    return encode


def decoder(model: bytes):
    """A column function ids -> text."""
    held: list[Vocabulary] = []

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        if not held:
            held.append(Vocabulary(model))
        return pa.array([None if i is None else held[0].decode(np.array(i, np.int64)).tobytes()[1:].decode("utf-8", "replace")
                         for i in ids.to_pylist()], pa.string())

    return decode


def changed(ids: list[int], changes) -> list[int]:
    """Another way of a text, from its best one and the changes."""
    out, done = [], 0
    for change in changes:
        out += ids[done:change["at"]] + list(change["ids"])
        done = change["at"] + change["drop"]
    return out + ids[done:]


def read_model(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def with_pieces(docs: DataFrame, text: str = "text", model: str | None = None, n: int = 3) -> DataFrame:
    """The rows with ids, score, exact and others (the next best ways as changes to ids).

    The texts are read twice, first to estimate the probabilities of the pieces.
    The new columns get underscores at the end where docs has columns of these names.
    """
    names = ["ids", "score", "exact", "others"]
    (ways, *new) = spare(docs, "ways", *names)
    proto = read_model(model)
    return (docs.withColumn(ways, encoder(proto, n, piece_uses(docs, text, proto))(F.col(text)))
            .select(*docs.columns, *[F.col(ways)[c].alias(as_) for c, as_ in zip(names, new, strict=True)]))


def document_pieces(spark, root: str) -> DataFrame:
    """The three best ways to split each document into pieces: doc_id, ids, score, exact, others."""
    return with_pieces(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")).drop("text")


ship_by_value(__name__)
