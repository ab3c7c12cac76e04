"""Quality rules: repetition and tokeniser fertility.

Text that a public vocabulary cuts into unusually small or large pieces, that
falls back to single bytes, or whose tokens are too uniform is not ordinary prose
of its language.
"""

from __future__ import annotations

import os
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm import text_arrays as TA

# Characters per token that clean prose keeps to, measured with a 32,000-piece vocabulary;
# "" is for all other languages.  Plain English reaches 5, and rare words bring any text down to half of that.
BANDS: dict[str, tuple[float, float]] = {"en": (2.2, 6.5), "fr": (2.1, 6.0), "de": (2.2, 6.0), "es": (1.95, 6.0), "": (1.2, 6.5)}
# The vocabulary spells out most scripts but Latin and Cyrillic letter by letter, and those
# it lacks byte by byte.  Prose then has the entropy of its alphabet, 4 bits and more.
SPELLED = (0.3, 2.0)
SPELLED_ENTROPY = 3.6
# Largest share of tokens that are single bytes.
MOST_BYTES = 0.25
# From this many tokens on, the measures are steady; the limits for shorter texts are wider.
STEADY_TOKENS = 100
# Least entropy of shorter texts, as a share of what tokens that all differ would have.
SHORT_ENTROPY = 0.5

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
# Longer texts are tokenised in parts of about so many characters, cut at spaces.
_PART = 200_000

_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long, chars_per_token double, byte_share double, entropy double, spelled boolean"


def _repeated_words(word: np.ndarray, doc: np.ndarray, rows: int, width: int = 5) -> np.ndarray:
    """Per row, the words in ``width``-word windows that the row holds at least twice."""
    if len(word) < width:
        return np.zeros(rows, np.int64)
    count = len(word) - width + 1
    window = doc[:count].astype(np.uint64)
    for k in range(width):
        window = TA.mix(window * np.uint64(3) + word[k : k + count])
    whole = np.flatnonzero(doc[:count] == doc[width - 1 :])
    order = whole[np.argsort(window[whole], kind="stable")]
    same = window[order][1:] == window[order][:-1]
    covered = np.zeros(len(word) + 1, np.int64)
    twice = order[np.r_[same, False] | np.r_[False, same]] if len(order) else order
    np.add.at(covered, twice, 1)
    np.add.at(covered, twice + width, -1)
    return np.bincount(doc[np.cumsum(covered[:-1]) > 0], minlength=rows)


def _repeated_lines(text: str) -> int:
    lines = [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
    return len(lines) - len(set(lines))


def _parts(text: str) -> Iterator[str]:
    at = 0
    while len(text) - at > _PART:
        cut = text.find(" ", at + _PART)
        if cut < 0:
            break
        yield text[at:cut]
        at = cut
    yield text[at:]


def _spelled(text: str) -> bool:
    """Whether at least half of the characters are letters of one script other than Latin."""
    scripts: Counter[str] = Counter()
    ink = 0
    for c, n in Counter(text).items():
        ink += 0 if c.isspace() else n
        if c >= "\u0370" and unicodedata.category(c)[0] in "LM":
            script = unicodedata.name(c, "").split(" ")[0].split("-")[0]
            # Japanese mixes three scripts.
            scripts["CJK" if script in ("HIRAGANA", "KATAKANA") else script] += n
    del scripts["LATIN"], scripts[""]
    return 2 * max(scripts.values(), default=0) >= max(ink, 1)


def _measures(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
        single = np.array([pieces.is_byte(k) for k in range(pieces.vocab_size())])
        for batch in batches:
            for part in TA.slices(batch):
                data, at = TA.text_bytes(part.column("text"))
                start, end, before = TA.words(data, at)
                doc = np.repeat(np.arange(len(part)), np.diff(before))
                repeats = _repeated_words(TA.word_hashes(data, start, end), doc, len(part))
                # Code points start at every byte that continues none.
                points = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
                white, symbols = (np.r_[0, np.cumsum(table[data])] for table in (TA.WHITE, _SYMBOL))
                per_row = lambda total: np.diff(total[at])
                texts = [t or "" for t in part.column("text").to_pylist()]
                tokens, length, bytes_, entropy = (np.zeros(len(part)) for _ in range(4))
                spelled = np.zeros(len(part), bool)
                for k, text in enumerate(texts):
                    ids = np.concatenate([np.array(x, np.int64) for x in pieces.encode(list(_parts(text)), num_threads=1)])
                    if len(ids):
                        _, count = np.unique(ids, return_counts=True)
                        share = count / len(ids)
                        tokens[k], length[k], bytes_[k], entropy[k] = len(ids), len(text) / len(ids), single[ids].mean(), -(share * np.log2(share)).sum()
                        spelled[k] = length[k] <= SPELLED[1] and _spelled(text)
                columns = [np.diff(before), per_row(points) - per_row(white), per_row(symbols), np.array([_repeated_lines(t) for t in texts]), repeats, tokens.astype(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("lang"), *(pa.array(c, pa.int64()) for c in columns), *(pa.array(c, pa.float64()) for c in (length, bytes_, entropy)), pa.array(spelled)],
                    ["doc_id", "lang", *(c.split()[0] for c in _SCHEMA.split(", "))])

    return run


def quality_rules(documents: DataFrame, vocabulary: str | None = None, bands: Mapping[str, tuple[float, float]] = BANDS) -> DataFrame:
    """Measures of every document, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 10 words, or over 20 % of the words stand in
    five-word windows that occur twice or more in the text.  Of the rest, texts are
    kept if their characters per token lie in the band of their language, at most
    ``MOST_BYTES`` of the tokens are single bytes and the token entropy is high enough
    for the length.  Below ``STEADY_TOKENS`` tokens, the limits widen as the text gets
    shorter.  Texts of other languages in a script that the vocabulary spells out have
    limits of their own.

    ``vocabulary`` is a sentencepiece model with byte fallback, by default
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names; every
    executor must have it.  Null texts count as empty and fail; a null or unknown
    language has the widest band.  Repeated rows are judged each.  Reads only
    ``doc_id``, ``text`` and, where there is one, ``lang``.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    lang = F.col("lang").cast("string") if "lang" in documents.columns else F.lit(None).cast("string")
    measured = documents.select(F.col("doc_id").cast("long"), lang.alias("lang"), F.col("text").cast("string")).mapInArrow(_measures(vocabulary), "doc_id long, lang string, " + _SCHEMA)
    other = ~F.coalesce("lang", F.lit("")).isin([b for b in bands if b])
    tokens = F.greatest("n_tokens", F.lit(1))
    wider = F.greatest(F.lit(1.0), 1 + 2 * (1 - tokens / STEADY_TOKENS))
    within = lambda low, high: F.col("chars_per_token").between(low / wider, high * wider)
    band = F.lit(False)
    for name, (low, high) in bands.items():
        own = F.coalesce("lang", F.lit("")) == name if name else other
        band = band | (own & within(low, high))
    # Clean prose of 100 tokens has an entropy of 5.4 bits and more, from 200 tokens on 5.9.
    short, varied = SHORT_ENTROPY * F.log2(tokens), 5.3 + 0.5 * F.least(F.lit(1.0), F.log2(tokens / STEADY_TOKENS))
    least = lambda steady: F.when(tokens < STEADY_TOKENS, short).otherwise(steady)
    spelled = other & F.col("spelled") & within(*SPELLED) & (F.col("entropy") >= least(F.lit(SPELLED_ENTROPY)))
    fluent = spelled | (band & (F.col("entropy") >= least(varied)) & (F.col("byte_share") <= MOST_BYTES * wider))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & fluent).alias("kept"),
        "n_tokens", "chars_per_token", "byte_share", "entropy")
