"""Subword ids of whole Arrow batches, encoding each distinct word once.

Byte-level pair encoding never merges across the white space before a word, so
a text's ids are those of its words, each taken with the white space before it.
A batch's distinct words are encoded in long runs, cut apart by the byte length
of each id, and gathered back per text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import tiktoken

from retail_metrics.llm.words import SPACE, range_hashes, text_slices, word_bounds

# How this vocabulary cuts text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = b"<|endoftext|>"  # has the id after the vocabulary's last
RUN_BYTES = 1 << 20
GATHERED_IDS = 1 << 19

_LEADS = np.zeros(256, bool)
_LEADS[[0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]] = True


def tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of all ranges [start, start + size), one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


class SubwordEncoder:
    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.size = max(ranks.values()) + 1
        self.lengths = np.zeros(self.size, np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]
        self.spaced = np.zeros(self.size, bool)  # ids that begin with a space
        self.spaced[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True

    def encode(self, text: bytes) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text.decode()), np.int32)

    def encode_with_control(self, text: bytes) -> np.ndarray:
        """Ids of a text in which the end-of-text mark is one id that parts what stands around it."""
        parts = [self.encode(part) for part in text.split(END_OF_TEXT)]
        return np.concatenate([parts[0], *(np.append(np.int32(self.size), part) for part in parts[1:])]).astype(np.int32)

    def encode_batch(self, data: np.ndarray, offsets: np.ndarray, control: bool = False) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(first row, end row, ids, id offsets per text) of runs of texts, in order.

        With ``control``, an end-of-text mark written in a text is that one id; else it is text like any other.
        """
        hashes, cuts, bounds, base = [], [], [np.zeros(1, np.int64)], 0
        for _, _, piece, piece_offsets in text_slices(data, offsets):
            _, ends, _ = word_bounds(piece, piece_offsets)
            mark = np.zeros(len(piece) + 1, bool)
            mark[piece_offsets] = mark[ends] = True
            edges = np.flatnonzero(mark)
            codes = piece.astype(np.uint64) * np.uint64(0xA0761D6478BD642F) + np.uint64(0xE7037ED1A0B428DB)
            hashes.append(range_hashes(codes, edges[:-1], edges[1:]))
            cuts.append(edges[:-1] + base)
            bounds.append(np.searchsorted(edges, piece_offsets[1:]) + sum(map(len, hashes[:-1])))
            base += len(piece)
        if not base:
            yield 0, len(offsets) - 1, np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
            return
        starts = np.concatenate(cuts)
        sizes = np.diff(np.append(starts, base))
        bounds = np.concatenate(bounds)
        _, first, which = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        ids, begins, counts = self._distinct(data, starts[first], sizes[first])
        whole, encode = self._oddly_spaced(data, offsets), self.encode
        if control and len(marked := self._marked(data, offsets)):
            whole, encode = np.union1d(whole, marked), self.encode_with_control
        per_text = np.concatenate([[0], np.cumsum(counts[which])])[bounds]
        row, rows = 0, len(offsets) - 1
        while row < rows:
            end = max(row + 1, int(np.searchsorted(per_text, per_text[row] + GATHERED_IDS, "right")) - 1)
            own = which[bounds[row] : bounds[end]]
            found, places = ids[spans(begins[own], counts[own])], per_text[row : end + 1] - per_text[row]
            odd = whole[(whole >= row) & (whole < end)]
            if len(odd):
                parts = np.split(found, places[1:-1])
                for i in odd:
                    parts[i - row] = encode(data[offsets[i] : offsets[i + 1]].tobytes())
                found, places = np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])
            yield row, end, found, places
            row = end

    def encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words ``data[start:end]``, each taken alone with a space before it, and id offsets per word."""
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(1, np.int64)
        sizes = ends - starts + 1
        begins = np.cumsum(sizes) - sizes
        text = np.full(int(sizes.sum()), 32, np.uint8)
        text[spans(begins + 1, sizes - 1)] = data[spans(starts, sizes - 1)]
        ids, places, counts = self._distinct(text, begins, sizes)
        ids = ids[spans(places, counts)]
        odd = self._oddly_spaced(text, np.append(begins, len(text)))
        if len(odd):
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for i in odd:
                parts[i] = self.encode(text[begins[i] : begins[i] + sizes[i]].tobytes())
            ids, counts = np.concatenate(parts), np.array([len(part) for part in parts])
        return ids, np.concatenate([[0], np.cumsum(counts)])

    def _distinct(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct pieces of text, with each piece's first place and number of ids."""
        begins, counts, found, total = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64), [], 0
        blank = SPACE[data[starts + sizes - 1]]
        for i in np.flatnonzero(blank):  # white space at the end of texts must not meet the next piece
            ids = self.encode(data[starts[i] : starts[i] + sizes[i]].tobytes())
            begins[i], counts[i] = total, len(ids)
            found.append(ids)
            total += len(ids)
        # A line break before a text's first word keeps it apart; its id is left out again.
        for bare in (False, True):
            rest = np.flatnonzero(~blank & (SPACE[data[starts]] != bare))
            at = 0
            while at < len(rest):
                own = rest[at : at + max(1, int(np.searchsorted(np.cumsum(sizes[rest[at:]]), RUN_BYTES)))]
                at += len(own)
                length = sizes[own] + bare
                text = np.full(int(length.sum()), 10, np.uint8)
                ends = np.cumsum(length)
                text[spans(ends - sizes[own], sizes[own])] = data[spans(starts[own], sizes[own])]
                ids = self.encode(text.tobytes())
                last = np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1
                first = np.concatenate([[0], last[:-1]]) + bare
                begins[own], counts[own] = first + total, last - first
                found.append(ids)
                total += len(ids)
        return np.concatenate(found), begins, counts

    @staticmethod
    def _marked(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Texts that hold an end-of-text mark; one that begins in another text is none, but does no harm."""
        at = np.array([found.start() for found in re.finditer(re.escape(END_OF_TEXT), memoryview(np.ascontiguousarray(data)))], np.int64)
        return np.unique(np.searchsorted(offsets, at, "right") - 1)

    @staticmethod
    def _oddly_spaced(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Texts that may hold white space beyond ASCII, which can join the white space after it."""
        at = np.flatnonzero(_LEADS[data])
        after = data[np.minimum(at + 1, len(data) - 1)]
        lead = data[at]
        odd = (lead < 0x20) | (lead == 0xC2) & ((after == 0x85) | (after == 0xA0)) | (lead == 0xE1) & (after == 0x9A)
        odd |= (lead == 0xE2) & ((after == 0x80) | (after == 0x81)) | (lead == 0xE3) & (after == 0x80)
        return np.unique(np.searchsorted(offsets, at[odd], "right") - 1)


_LOADED: dict[str, SubwordEncoder] = {}


def encoder(path: str) -> SubwordEncoder:
    """The encoder of a vocabulary file, loaded once per process."""
    if path not in _LOADED:
        _LOADED[path] = SubwordEncoder(path)
    return _LOADED[path]
