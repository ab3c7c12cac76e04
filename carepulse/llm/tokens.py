"""Token ids of whole texts, with each distinct word tokenised once."""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from carepulse.llm import text_arrays as TA

# Words that a worker remembers, some 10 MB.
_REMEMBERED = 200_000
# Marks the end of a word in vocabularies that tell word ends apart.
_END = "\0"
_SPACED = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LOWER = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary file stands for."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(others)}


def _pieces(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each piece between single spaces, and whether it is its text's first.

    Between a space and what surrounds it, the vocabularies always cut; of several white
    characters in a row, each may belong to either side, so they stay in one piece.
    """
    space = np.flatnonzero(data == 32)
    around = np.r_[data, np.zeros(3, np.uint8)]
    inner = ~np.isin(space, at) & ~np.isin(space + 1, at)
    cut = space[inner & ~_white(*(around[space + k] for k in (1, 2, 3))) & ~_white_end(*(around[space - k] for k in (3, 2, 1)))]
    rows = at[:-1][np.diff(at) > 0]
    start = np.sort(np.r_[rows, cut + 1])
    return start, np.sort(np.r_[cut, rows[1:], len(data)]), np.isin(start, rows)


def _white(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Whether the character that starts with these bytes may be white."""
    wide = (a == 0xE2) & ((b == 0x80) | (b == 0x81)) & ((c <= 0x8A) | (c == 0x9F) | (c >= 0xA8))
    return (a <= 32) | ((a == 0xC2) & ((b == 0x85) | (b == 0xA0))) | wide | ((a == 0xE1) & (b == 0x9A)) | ((a == 0xE3) & (b == 0x80))


def _white_end(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Whether the character that ends with these bytes may be white."""
    return (c <= 32) | ((b == 0xC2) & _white(b, c, c)) | ((a >= 0xE1) & (a <= 0xE3) & _white(a, b, c))


def _unusual(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which pieces only the file's own tokenizer reads surely right.

    Those are pieces with the characters that ``_quick_encoder`` uses as marks, with what
    may be a special token, ``<|...|>``, with white space at the end, or with characters
    from U+0240 on, whose rules depend on the library's Unicode version.
    """
    odd = (data == 0) | (data == 13) | (data >= 0xC9)
    odd[:-1] |= (data[:-1] == 60) & (data[1:] == 124)
    total = np.r_[0, np.cumsum(odd)]
    last = np.r_[data, np.zeros(3, np.uint8)]
    return (total[end] > total[start]) | _white_end(*(last[end - k] for k in (3, 2, 1)))


def _quick_encoder(path: str) -> Callable[[str], tuple[np.ndarray, int]] | None:
    """An encoder for usual words several times as fast as the file's own, if it is of a known kind.

    It takes words with a line return after each, and returns their ids and the id that a
    line return has among them.  Merging the pair with the lowest id first gives the ids of a file whose merges are in
    the order of their ids.
    """
    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    model, suffix = file["model"], file["model"].get("end_of_word_suffix") or ""
    steps = (file["pre_tokenizer"] or {}).get("pretokenizers", [file["pre_tokenizer"]])
    merged = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "", 1)] for m in model["merges"]]
    if merged != sorted(merged) or not all(s and s["type"] in ("Split", "ByteLevel") for s in steps):
        return None
    value, ranks = _byte_values(), {}
    for token, k in model["vocab"].items():
        ends = bool(suffix) and token.endswith(suffix)
        ranks[bytes(value[c] for c in (token.removesuffix(suffix) if ends else token)) + _END.encode() * ends] = k
    ids = lambda encoding, text: np.array(encoding.encode_ordinary(text), np.uint32)
    if not suffix and file["normalizer"] is None and steps[0].get("use_regex"):
        spaced = tiktoken.Encoding("spaced", pat_str=_SPACED, mergeable_ranks=ranks, special_tokens={})
        return lambda words: (ids(spaced, words), ranks[b"\r"])
    if suffix and steps[0].get("pattern") == {"Regex": _LOWER} and [n["type"] for n in file["normalizer"]["normalizers"]] == ["NFC", "Replace", "Lowercase"]:
        parts = regex.compile(_LOWER + "|\r")
        ends = tiktoken.Encoding("ends", pat_str="[^\\x00]*\\x00", mergeable_ranks=ranks, special_tokens={})
        return lambda words: (ids(ends, _END.join([*parts.findall(words.lower()), ""])), ranks[b"\r\0"])
    return None


class WordTokenizer:
    """Token ids of a BPE vocabulary file of the ``tokenizers`` library that cuts at spaces.

    The ids are those of the whole text.  Most words of a corpus recur, so a table of
    words already seen, by 64-bit hash, replaces most of the work; it is emptied when full.
    Without ``special``, the names of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str, special: bool = True):
        self.path, self.special = path, special
        self.quick = _quick_encoder(path)
        self._clear()

    @functools.cached_property
    def tokenizer(self):
        """The library's own tokenizer, loaded once a text needs it."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = not self.special
        return tokenizer

    def _clear(self) -> None:
        self.seen = np.zeros(0, np.uint64)
        self.ids, self.start, self.length = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, hashes: np.ndarray, words: list[bytes], quick: bool) -> None:
        if quick:
            ids, mark = self.quick(b"\r".join([*words, b""]).decode())
            size = np.diff(np.flatnonzero(ids == mark), prepend=-1) - 1
            ids = ids[ids != mark]
        else:
            found = [x.ids for x in self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)]
            size = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter(chain.from_iterable(found), np.uint32, int(size.sum()))
        seen, start, length = np.r_[self.seen, hashes], np.r_[self.start, len(self.ids) + np.cumsum(size) - size], np.r_[self.length, size]
        order = np.argsort(seen, kind="stable")
        self.seen, self.start, self.length, self.ids = seen[order], start[order], length[order], np.r_[self.ids, ids]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text as an array; none for null and empty texts."""
        data, at = TA.text_bytes(texts)
        if not len(data):
            return [np.zeros(0, np.uint32)] * len(texts)
        if len(self.seen) > _REMEMBERED:
            self._clear()
        start, end, first = _pieces(data, at)
        hashes = TA.word_hashes(data, start, end)
        hashes[first] = TA.mix(hashes[first] + np.uint64(1))
        distinct, where, code = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.seen, distinct)
        new = np.flatnonzero(np.r_[self.seen, np.uint64(0)][place] != distinct) if len(self.seen) else np.arange(len(distinct))
        if len(new):
            raw, k = data.tobytes(), where[new]
            slow = _unusual(data, start[k], end[k]) | (self.quick is None)
            for group, quick in ((~slow, True), (slow, False)):
                if group.any():
                    # A piece that follows a space has it in front.
                    bounds = zip((start[k] - ~first[k])[group].tolist(), end[k][group].tolist(), strict=True)
                    self._learn(distinct[new[group]], [raw[a:b] for a, b in bounds], quick)
            place = np.searchsorted(self.seen, distinct)
        code = place[code]
        size = self.length[code]
        before = np.cumsum(size) - size
        ids = self.ids[np.repeat(self.start[code] - before, size) + np.arange(size.sum())]
        ends = np.r_[0, np.cumsum(size)][np.searchsorted(start, at)]
        return [ids[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


@functools.lru_cache(maxsize=1)
def word_tokenizer(path: str, special: bool = True) -> WordTokenizer:
    """The tokenizer of a vocabulary file, kept with its words for the later tasks of a worker."""
    return WordTokenizer(path, special)


def id_bytes(pieces: list[np.ndarray]) -> pa.Array:
    """Little-endian unsigned 32-bit ids, one binary value for each piece."""
    return pa.array([p.astype("<u4").tobytes() for p in pieces], pa.binary())
