"""Text helpers: quote cleaning, sentence and token splitting with offsets.

Sentences and tokens are regular-expression pieces that tile the cleaned
text, so every offset is a running sum of piece lengths.  Offsets count code
points from 0 and ``end`` is inclusive.  Everything here is a JVM-side
expression (``regexp_extract_all`` plus higher-order array functions); no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentence piece: optional leading white space, then text up to a run of
# sentence punctuation followed by white space or the end, a line break, or the end.
SENTENCE_PATTERN = r"\s*\S[^\n]*?(?:[.!?]+(?:\s|\z)|\n|\z)"
# Token piece: optional leading white space, then a link, a handle, a word of
# letters and digits (inner ' . / - joiners allowed) or any single other character.
TOKEN_PATTERN = r"\s*(?:https?://\S+|@[A-Za-z0-9_]+|[\p{L}\p{N}]+(?:['./-][\p{L}\p{N}]+)*|\S)"
# The white space the patterns know: space, tab, LF, VT, FF, CR.
WHITESPACE = " \t\n\x0b\f\r"

SENTENCE_TYPE = "array<struct<begin:int,end:int,result:string>>"
TOKEN_TYPE = "array<struct<sentence:int,begin:int,end:int,result:string>>"
_PIECE_TYPE = "array<struct<sentence:int,start:int,piece:string>>"


def strip_quotes(col: Column) -> Column:
    """Delete every ASCII double quote."""
    return F.regexp_replace(col, '"', "")


def ltrim_ws(col: Column) -> Column:
    return F.ltrim(col, F.lit(WHITESPACE))


def trim_ws(col: Column) -> Column:
    return F.btrim(col, F.lit(WHITESPACE))


def normalize_term(col: Column) -> Column:
    """Trim white space, collapse inner runs to one space, lower-case."""
    return F.lower(F.regexp_replace(trim_ws(col), r"\s+", " "))


def sentence_pieces(text: Column) -> Column:
    """Untrimmed sentence pieces with their number and start offset."""
    pieces = F.regexp_extract_all(text, F.lit(SENTENCE_PATTERN), 0)
    init = F.struct(
        F.lit(0).alias("pos"),
        F.lit(0).alias("idx"),
        F.array().cast(_PIECE_TYPE).alias("out"),
    )

    def step(acc, p):
        return F.struct(
            (acc["pos"] + F.length(p)).alias("pos"),
            (acc["idx"] + 1).alias("idx"),
            F.concat(
                acc["out"],
                F.array(F.struct(acc["idx"].alias("sentence"), acc["pos"].alias("start"), p.alias("piece"))),
            ).alias("out"),
        )

    return F.aggregate(F.coalesce(pieces, F.array().cast("array<string>")), init, step, lambda acc: acc["out"])


def sentences(text: Column) -> Column:
    """Trimmed sentences as ``array<struct<begin,end,result>>``."""

    def one(s):
        lead = F.length(s["piece"]) - F.length(ltrim_ws(s["piece"]))
        result = trim_ws(s["piece"])
        begin = s["start"] + lead
        return F.struct(
            begin.alias("begin"),
            (begin + F.length(result) - 1).alias("end"),
            result.alias("result"),
        )

    return F.transform(sentence_pieces(text), one)


def _piece_tokens(s: Column) -> Column:
    """Tokens of one sentence piece.  Offsets are a running sum over the token
    lengths (an ``aggregate`` over integers), then zipped with the tokens."""
    ws = F.regexp_extract_all(s["piece"], F.lit(TOKEN_PATTERN), 0)
    ends = F.aggregate(
        ws,
        F.struct(s["start"].alias("p"), F.array().cast("array<int>").alias("a")),
        lambda acc, w: F.struct(
            (acc["p"] + F.length(w)).alias("p"), F.concat(acc["a"], F.array(acc["p"] + F.length(w))).alias("a")
        ),
        lambda acc: acc["a"],
    )

    def one(w, e):
        body = ltrim_ws(w)
        return F.struct(
            s["sentence"].alias("sentence"), (e - F.length(body)).alias("begin"), (e - 1).alias("end"), body.alias("result")
        )

    return F.zip_with(ws, ends, one)


def tokens(text: Column) -> Column:
    """Tokens as ``array<struct<sentence,begin,end,result>>`` in text order."""
    return F.flatten(F.transform(sentence_pieces(text), _piece_tokens))


def token_texts(text: Column) -> Column:
    """Token texts only, without offsets.

    Sentence ends always fall right after white space and tokens never hold
    white space, so tokenizing the whole text gives the same pieces as
    tokenizing sentence by sentence.
    """
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), ltrim_ws)


def is_word_token(tok: Column) -> Column:
    """A token that starts with a letter or digit."""
    return tok.rlike(r"^[\p{L}\p{N}]")


def normalize_entity(chunk: Column) -> Column:
    """Entity key of a chunk: lower case, white-space runs as one space."""
    return F.lower(F.regexp_replace(chunk, r"\s+", " "))
