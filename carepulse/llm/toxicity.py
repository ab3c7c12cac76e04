"""Toxicity by compression distance: which of two dictionaries shortens a text more?

One zstandard dictionary holds what is typical of toxic text, the other what is
typical of ordinary text.  A text is read in windows of one word; each window is
compressed with both dictionaries, and the difference in length shows which kind of
text it belongs to.  The windows that speak most for toxic text decide, against a
threshold calibrated on labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm import text_arrays as TA

_WORD = re.compile(r"\w+")
# Follows every window and ends both dictionaries: the compressor finds no match in a
# text's last bytes and skips texts that hardly shrink, so bare words would all cost the same.
_TAIL = bytes(range(1, 32)) + b"0123456789ABCDEFGHIJKLMNOPQRSTUV"
# Words whose lengths a task remembers.
_REMEMBERED = 400_000


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    threshold: float


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _typical(own: Counter, other: Counter, ratio: float = 8, significance: float = 12) -> list[str]:
    """Words at least ``ratio`` times as frequent in ``own`` as in ``other``, the most significant first."""
    n, m = sum(own.values()), sum(other.values())
    found = []
    for word, k in own.items():
        o = other[word]
        if k * m > ratio * n * o:
            both = k + o
            g = 2 * (k * math.log(k * (n + m) / (both * n)) + (o * math.log(o * (n + m) / (both * m)) if o else 0))
            if g > significance:
                found.append((-g, word))
    return [word for _, word in sorted(found)]


def _dictionary(words: Iterable[str]) -> bytes:
    """Dictionary content; zstandard reaches the end most cheaply, so the most typical words come last."""
    return b"  " + "  ".join(reversed(list(words))).encode() + b"  " + _TAIL


class _Lengths:
    """Bytes that the toxic dictionary saves on a word, compared with the ordinary one."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.known: dict[str, int] = {}
        self.pair = [self._compressor(x) for x in (ordinary, toxic)]

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        how = zstandard.ZstdCompressionParameters.from_level(
            3, source_size=64, dict_size=len(content), min_match=4, strategy=zstandard.STRATEGY_GREEDY,
            write_content_size=False, write_dict_id=False, write_checksum=False)
        return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=how)

    def evidence(self, text: str | None) -> float:
        """What the two most toxic windows save, and a little for each further one."""
        words = _words(text)
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        for word in [w for w in set(words) if w not in self.known]:
            window = f" {word} ".encode() + _TAIL
            self.known[word] = len(self.pair[0].compress(window)) - len(self.pair[1].compress(window))
        saved = sorted((s for s in map(self.known.__getitem__, words) if s > 2), reverse=True)
        return sum(saved[:2]) + 0.05 * min(20, sum(s - 3 for s in saved[2:]))


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample: int = 3000, longest: int = 200_000) -> ToxicityModel:
    """Learn dictionaries and threshold from texts and ``labels`` (``doc_id, toxic``: 0 or 1).

    Fits on at most ``sample`` documents of each class, chosen by a hash of their
    id among the labels; texts over ``longest`` bytes are not learnt from.  Only the
    chosen texts leave their tasks.  A word counts once for each word that it follows, so
    that many copies of one document weigh no more than the document.  Two thirds of the
    sample give the dictionaries, all of it the threshold.  Null labels and texts are left
    out, and repeated rows count each; with no toxic document, no text is found toxic.
    """
    ids = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic", F.xxhash64("doc_id").alias("h"))
    chosen = [ids.where(F.col("toxic") == y).orderBy("h", "doc_id").limit(sample) for y in (0, 1)]
    known = documents.select("doc_id", "text").where(F.octet_length("text") <= longest)
    rows = known.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").collect()
    rows.sort(key=lambda r: (r.h, r.doc_id, r.text))
    texts = [[r.text for r in rows if r.toxic == y] for y in (0, 1)]
    follows: list[set] = [set(), set()]
    for y in (0, 1):
        for text in texts[y][: max(1, len(texts[y]) * 2 // 3)]:
            words = _words(text)
            follows[y].update(zip(["", *words], words, strict=False))
    ordinary, toxic = (Counter(word for _, word in pairs) for pairs in follows)
    bad = _typical(toxic, ordinary)
    plain = _typical(ordinary, toxic)
    plain += [word for word, _ in ordinary.most_common(max(300, len(bad)))]
    contents = _dictionary(bad), _dictionary(dict.fromkeys(plain[: max(300, len(bad))]))
    lengths = _Lengths(*contents)
    scores = sorted((lengths.evidence(text), y) for y in (0, 1) for text in texts[y])
    # The threshold with the fewest errors, halfway between two scores; errors weigh by class size.
    weight = [1 / max(1, len(t)) for t in texts]
    wrong = best = weight[0] * len(texts[0])
    threshold = scores[0][0] - 1 if scores else 0.0
    for k, (score, y) in enumerate(scores):
        wrong += weight[1] if y else -weight[0]
        after = scores[k + 1][0] if k + 1 < len(scores) else score + 2
        if after > score and wrong < best:
            best, threshold = wrong, (score + after) / 2
    return ToxicityModel(*contents, threshold if texts[1] else math.inf)


def _score(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _Lengths(model.toxic, model.ordinary)
        for batch in batches:
            for part in TA.slices(batch):
                # 0.7 at the threshold.
                scores = [1 / (1 + 3 / 7 * math.exp(min(700, model.threshold - lengths.evidence(t)))) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return run


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` of every document; 0.7 and more is toxic.

    Reads only ``doc_id`` and ``text``.  Null and empty texts hold no toxic window
    and score low.  Repeated rows are scored each.
    """
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_score(model), "doc_id long, score double")
