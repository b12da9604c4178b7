"""Subword pieces of a SentencePiece vocabulary, and the lattice of ways to split words into them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import sentencepiece

from cartwheel.llm.texts import IS_FIRST, HashIndex, Texts, count_before, hash_term, mix

#: How SentencePiece writes a space inside a piece.
SPACE_MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as bytes, with a space for the space mark, and a table that finds their beginnings by hash.

    `ids` has the piece that each beginning is, or -1 if it only starts longer ones.

    `score` is a piece's log-frequency, up to a constant. The file ranks its pieces
    by frequency but has no counts, so we take them to fall off as one over the rank.
    """

    pieces: list[bytes]
    byte_ids: np.ndarray
    score: np.ndarray
    ids: np.ndarray
    index: HashIndex
    spelled: np.ndarray
    spelled_at: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Reads a model with byte pieces, such as <0x0A>, for characters that have none of their own."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        byte_ids, pieces, usable = np.zeros(256, np.int64), [b""] * n, []
        for i in range(n):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[1:-1], 16)] = i
                pieces[i] = bytes([int(piece[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                pieces[i] = piece.replace(SPACE_MARK, " ").encode()
                if b" " not in pieces[i].lstrip(b" "):
                    usable.append(i)
        whole = {pieces[i]: i for i in usable}
        begun = list({p[:k] for p in whole for k in range(1, len(p) + 1)})
        ends = np.cumsum([len(p) for p in begun])
        hashes = Texts(np.frombuffer(b"".join(begun), np.uint8), np.array([0, ends[-1]])).hashes(np.append(0, ends[:-1]), ends)
        ids = np.array([whole.get(p, -1) for p in begun], np.int32)
        score = np.full(n, -np.log(n) - 3)
        score[usable] = -np.log(np.arange(len(usable)) + 2.0)
        order = np.argsort(hashes)
        return cls(pieces, byte_ids, score, ids[order], HashIndex(hashes[order], 19), np.frombuffer(b"".join(pieces), np.uint8), np.append(0, np.cumsum([len(p) for p in pieces])).astype(np.int32))

    def decode(self, ids: list[int]) -> bytes:
        """The text that pieces spell, in UTF-8, without the space that encoding puts first."""
        return b"".join(map(self.pieces.__getitem__, ids))[1:]

    def spells(self, ids: np.ndarray, first: np.ndarray, texts: Texts) -> np.ndarray:
        """Whether the pieces first[i] to first[i + 1] decode to text i, for all texts at once."""
        length = np.diff(self.spelled_at)[ids]
        stop = np.append(0, np.cumsum(length, dtype=np.int32))
        begin, size = stop[first[:-1]], np.diff(stop[first])
        want = np.diff(texts.offsets)
        if (size != want + (want > 0)).any():
            ends = zip(first, first[1:], texts.offsets, texts.offsets[1:])
            return np.array([self.decode(ids[a:b].tolist()) == texts.data[c:d].tobytes() for a, b, c, d in ends])
        data = self.spelled[np.repeat(self.spelled_at[ids] - stop[:-1], length) + np.arange(stop[-1], dtype=np.int32)]
        wrong = count_before(np.delete(data, begin[size > 0]) != texts.data)
        return wrong[texts.offsets[1:]] == wrong[texts.offsets[:-1]]


@dataclass(frozen=True)
class Chunks:
    """Texts as a sequence of chunks, which no piece crosses: a word with the spaces before it, or a line break.

    `kind` numbers the distinct chunks; `data`, `start` and `end` hold those.
    """

    row: np.ndarray
    kind: np.ndarray
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    n_rows: int

    @classmethod
    def of(cls, texts: Texts) -> Chunks:
        """A space is put before each text that isn't empty, as SentencePiece does."""
        size = np.diff(texts.offsets)
        offsets = np.append(0, np.cumsum(size + (size > 0)))
        data = np.full(offsets[-1], 32, np.uint8)
        rest = np.ones(len(data), bool)
        rest[offsets[:-1][size > 0]] = False
        data[rest] = texts.data
        begins = np.zeros(len(data) + 1, bool)
        blank, broken = data == 32, data == 10
        begins[1:-1] = (blank[1:] & ~blank[:-1]) | broken[1:] | broken[:-1]
        begins[offsets] = True
        start = np.flatnonzero(begins[:-1])
        end = np.append(start[1:], len(data)).astype(np.int64)
        _, first, kind = np.unique(Texts(data, offsets).hashes(start, end), return_index=True, return_inverse=True)
        length = (end - start)[first]
        stop = np.cumsum(length)
        spread = np.repeat(start[first] - stop + length, length) + np.arange(stop[-1] if len(stop) else 0)
        return cls(np.searchsorted(offsets, start, "right") - 1, kind, data[spread], stop - length, stop, len(size))


@dataclass(frozen=True)
class Lattice:
    """For distinct chunks, all pieces that fit, as edges between places in their bytes.

    Edges are in order of their start, then of length, longest first; those from a
    place are first[place] to first[place + 1]. `chance` says how often each edge
    is taken from its place when whole splits are drawn by their score.
    """

    first: np.ndarray
    end: np.ndarray
    id: np.ndarray
    chance: np.ndarray

    @classmethod
    def of(cls, chunks: Chunks, vocabulary: Vocabulary) -> Lattice:
        first, end, id_ = edges_of(chunks, vocabulary)
        stop = np.repeat(chunks.end, chunks.end - chunks.start)
        n = len(stop)
        size, chance = np.diff(first), vocabulary.score[id_]
        total = np.zeros(n + 1)  # log of the summed weight of all splits from a place to its chunk's end
        beyond = np.where(end == np.repeat(stop, size), n, end)
        heads = np.flatnonzero(size)
        left = stop[heads] - heads
        heads = heads[np.argsort(left.astype(np.uint16) if left.max(initial=0) < 1 << 16 else left, kind="stable")]
        levels = np.append(0, np.cumsum(np.bincount(left)))
        for a, b in zip(levels, levels[1:]):  # places by their distance from the end
            at = heads[a:b]
            if not len(at):
                continue
            edge = first[at]
            sums, k = chance[edge] + total[beyond[edge]], 1
            more = np.flatnonzero(size[at] > k)
            while len(more):
                edge = first[at[more]] + k
                sums[more] = np.logaddexp(sums[more], chance[edge] + total[beyond[edge]])
                k += 1
                more = more[size[at[more]] > k]
            total[at] = sums
        chance += total[beyond]
        chance -= np.repeat(total[:n], size)
        return cls(first, end, id_, np.exp(chance, out=chance))


def pieces_at(data: np.ndarray, places: np.ndarray, left: np.ndarray, vocabulary: Vocabulary) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The pieces that fit at places with so many bytes left, shortest first: their length, which of the places have one, and its id."""
    open_, sums, length = np.arange(len(places)), np.zeros(len(places), np.uint64), 0
    while len(open_):  # places whose next bytes begin some piece
        length += 1
        sums += hash_term(data[places[open_] + (length - 1)], length - 1)
        hit, begun = vocabulary.index.find(mix(sums))
        open_, sums, piece = open_[hit], sums[hit], vocabulary.ids[begun]
        whole = np.flatnonzero(piece >= 0)
        yield length, open_[whole], piece[whole]
        longer = left[open_] > length
        open_, sums = open_[longer], sums[longer]


def longest_pieces(chunks: Chunks, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The longest pieces that fit, from the left, for each distinct chunk: all ids, and how many each chunk has."""
    here, steps, owners = chunks.start, [], []
    active = np.arange(len(here))
    size = np.zeros(len(here), np.int64)
    while len(active):
        piece, width = vocabulary.byte_ids[chunks.data[here]], np.ones(len(here), np.int64)
        for length, at, ids in pieces_at(chunks.data, here, chunks.end[active] - here, vocabulary):
            piece[at], width[at] = ids, length
        steps.append(piece)
        owners.append(active)
        size[active] += 1
        here = here + width
        going = here < chunks.end[active]
        active, here = active[going], here[going]
    start = np.append(0, np.cumsum(size))
    split = np.zeros(start[-1], np.uint16)
    for k, (found, owner) in enumerate(zip(steps, owners)):
        split[start[owner] + k] = found
    return split, size


def edges_of(chunks: Chunks, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pieces in distinct chunks: each place's first edge, and the edges' ends and piece ids.

    Characters without a piece of their own have one edge for each of their bytes.
    """
    data, n = chunks.data, len(chunks.data)
    heads = np.flatnonzero(IS_FIRST[data])
    width = np.diff(np.append(heads, n))
    left = np.repeat(chunks.end, chunks.end - chunks.start)[heads] - heads
    found, count, alone = [], np.zeros(n, np.uint8), np.zeros(len(heads), bool)
    for length, begins, ids in pieces_at(data, heads, left, vocabulary):
        at = heads[begins]
        found.append((length, at.astype(np.int32), ids, count[at]))
        count[at] += 1
        alone[begins] |= width[begins] == length
    bare = np.flatnonzero(np.repeat(~alone, width))
    found.append((1, bare, vocabulary.byte_ids[data[bare]], count[bare]))
    count[bare] += 1
    first = np.append(0, np.cumsum(count, dtype=np.int64))
    end, id_ = np.zeros(first[-1], np.int64), np.zeros(first[-1], np.int32)
    for length, start, ids, shorter in found:
        at = first[start + 1] - 1 - shorter
        end[at], id_[at] = start + length, ids
    return first, end, id_
