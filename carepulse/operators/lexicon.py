"""Lexicon entity models: term lookup, begin-inside-outside tags and chunks.

Matching is leftmost-longest within a sentence and case-insensitive.  The plan:

1. per row, build candidate n-grams (1 to the longest term's word count) of
   lower-cased tokens that stay inside one sentence, as an array expression;
2. explode the candidates and equi-join them to the lexicon on the n-gram
   text -- a broadcast hash join when the lexicon is small enough (checked),
   else a shuffle join -- so lookups are hashed, never scanned;
3. group the few matches per row and pick leftmost-longest, non-overlapping
   matches per model with one ``aggregate`` pass.  A row's text travels with
   its first candidate only, so a long text is not copied for each of its tokens.

A lexicon of up to ``TERMS_IN_ROW`` terms is part of the plan itself: candidates that are no
term are dropped inside the row, before step 2.  Where the text need not travel, the
labels are found there too, and nothing is joined, grouped or shuffled.

The matches of a model are exactly its chunks: every match starts with ``B-``
and matches never overlap or cross sentences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions import text as T
from carepulse.session import bounded_broadcast, spread

MODELS = ("diseases", "posology", "clinical")
# Export folder of each lexicon model's daily result (names as published).
EXPORT_NAMES = {"diseases": "disease_ner_result", "posology": "psology_ner_result", "clinical": "clinical_ner_result"}

# Most terms, and most labels of all models, that are looked up inside a row.
TERMS_IN_ROW = 10_000
LABELS_IN_ROW = 64

_MATCH_TYPE = "array<struct<model:string,i:int,nk:int,k:int,label:string,sentence:int,begin:int,end:int>>"


def load_lexicon_model(lexicon: DataFrame) -> DataFrame:
    """One label per (model, normalized term): the smallest in code-point order."""
    return (
        lexicon.select("model", T.normalize_term(F.col("term")).alias("term"), "label")
        .where(F.col("term") != "")
        .groupBy("model", "term")
        .agg(F.min("label").alias("label"))
    )


def max_term_words(model: DataFrame) -> int:
    """Word count of the longest term (a single scalar from the small model table)."""
    row = model.agg(F.max(F.size(F.split(F.col("term"), " "))).alias("n")).first()
    return int(row["n"] or 0)


def small_lexicon(model: DataFrame) -> list | None:
    """The ``model, term, label`` rows of a clean lookup, or None if there are too many for a plan."""
    rows = model.select("model", "term", "label").limit(TERMS_IN_ROW + 1).collect()
    return rows if len(rows) <= TERMS_IN_ROW and len({(r.model, r.label) for r in rows}) <= LABELS_IN_ROW else None


def longest_term(model: DataFrame, known: list | None) -> int:
    """Word count of the longest term, at least 1; ``known`` is the model's :func:`small_lexicon`."""
    return max(max_term_words(model) if known is None else max((len(r.term.split(" ")) for r in known), default=0), 1)


def candidate_ngrams(toks: Column, lw: Column, n_max: int, known: list | None = None) -> Column:
    """Candidate spans ``struct<i,k,key,sentence,begin,end>`` of 1..n_max tokens
    inside one sentence; ``key`` is the lower-cased tokens joined by spaces.  With the rows
    of a small lexicon as ``known``, only its terms."""
    terms = None if known is None else sorted({r.term for r in known})
    starts = None if known is None else sorted({t.split(" ")[0] for t in terms})

    def at(t, i):
        parts = []
        for k in range(1, n_max + 1):
            last = F.get(toks, i + (k - 1))
            key = F.when(
                last.isNotNull() & (last["sentence"] == t["sentence"]),
                F.concat_ws(" ", *[F.get(lw, i + j) for j in range(k)]),
            )
            parts.append(
                F.struct(
                    i.alias("i"), F.lit(k).alias("k"), key.alias("key"),
                    t["sentence"].alias("sentence"), t["begin"].alias("begin"), last["end"].alias("end"),
                )
            )
        return F.array(*parts) if known is None else F.when(F.get(lw, i).isin(starts), F.array(*parts))

    if known is None:
        return F.filter(F.flatten(F.transform(toks, at)), lambda c: c["key"].isNotNull())
    begun = F.filter(F.transform(toks, at), lambda c: c.isNotNull())
    return F.filter(F.flatten(begun), lambda c: c["key"].isNotNull() & c["key"].isin(terms))


def matches_in_row(known: list, n_max: int) -> Column:
    """The chosen matches of a row with ``contents``, ``tokens`` and ``lw``, each with its ``chunk``."""
    match_type = _MATCH_TYPE[:-2] + ",chunk:string>>"
    if not known:
        return F.array().cast(match_type)
    terms: dict[tuple, list] = {}
    for r in known:
        terms.setdefault((r.model, r.label), []).append(r.term)

    def labelled(c):
        chunk = F.substring(F.col("contents"), c["begin"] + 1, c["end"] - c["begin"] + 1)
        return F.filter(F.array(*[F.when(c["key"].isin(own), F.struct(
            F.lit(model).alias("model"), c["i"].alias("i"), (-c["k"]).alias("nk"), c["k"].alias("k"), F.lit(label).alias("label"),
            c["sentence"].alias("sentence"), c["begin"].alias("begin"), c["end"].alias("end"), chunk.alias("chunk"),
        )) for (model, label), own in terms.items()]), lambda m: m.isNotNull())

    spans = candidate_ngrams(F.col("tokens"), F.col("lw"), n_max, known)
    return pick_leftmost_longest(F.sort_array(F.flatten(F.transform(spans, labelled))), match_type)


def pick_leftmost_longest(ms: Column, match_type: str = _MATCH_TYPE) -> Column:
    """Greedy scan over matches sorted by (model, start, longest first).

    A match of ``match_type`` has at least ``model``, its first token ``i`` and its length ``k``.
    """
    init = F.struct(
        F.lit(None).cast("string").alias("model"),
        F.lit(0).alias("nf"),
        F.array().cast(match_type).alias("out"),
    )

    def step(acc, x):
        same = F.coalesce(x["model"] == acc["model"], F.lit(False))
        nf = F.when(same, acc["nf"]).otherwise(F.lit(0))
        take = x["i"] >= nf
        return F.struct(
            x["model"].alias("model"),
            F.when(take, x["i"] + x["k"]).otherwise(nf).alias("nf"),
            F.when(take, F.concat(acc["out"], F.array(x))).otherwise(acc["out"]).alias("out"),
        )

    return F.aggregate(ms, init, step, lambda acc: acc["out"])


def tokenized_rows(rows: DataFrame, keep=(), clean: bool = True) -> DataFrame:
    """Rows with a ``row_uid``, cleaned ``contents``, ``tokens`` and lower-cased ``lw``.

    Rows whose cleaned text is null or empty are dropped (they have no tokens).
    With ``clean=False`` the text keeps its double quotes.
    """
    text = T.strip_quotes(F.col("contents")) if clean else F.col("contents")
    c = rows.withColumn("contents", text).where(
        F.col("contents").isNotNull() & (F.col("contents") != "")
    )
    uid = F.col("row_uid") if "row_uid" in rows.columns else F.monotonically_increasing_id()
    return (
        spread(c.select(*keep, "contents", uid.alias("row_uid")), "row_uid")
        .withColumn("tokens", T.tokens(F.col("contents")))
        .withColumn("lw", F.transform("tokens", lambda t: F.lower(t["result"])))
    )


def candidate_rows(toks: DataFrame, n_max: int, keep=(), known: list | None = None) -> DataFrame:
    """``row_uid, row, i, k, key, sentence, begin, end`` per candidate span; ``row`` holds
    ``keep..., contents`` at a row's first candidate and is null at the others."""
    spans = candidate_ngrams(F.col("tokens"), F.col("lw"), max(n_max, 1), known)
    exploded = toks.select("row_uid", *keep, "contents", F.posexplode(spans).alias("_pos", "c"))
    return exploded.select("row_uid", F.when(F.col("_pos") == 0, F.struct(*keep, "contents")).alias("row"), "c.*")


def match_rows(toks: DataFrame, model: DataFrame, keep=(), n_max: int | None = None) -> DataFrame:
    """Selected matches per row: ``row_uid, keep..., contents, ms`` where ``ms``
    is the array of chosen spans (``model, i, k, label, sentence, begin, end``).

    Only rows with at least one match appear.
    """
    known = small_lexicon(model)
    n_max = n_max if n_max is not None else longest_term(model, known)
    lex = bounded_broadcast(model.select(F.col("term").alias("key"), "model", "label"), row_bytes=96)
    hits = candidate_rows(toks, n_max, keep, known).join(lex, "key", "left").where("model is not null or row is not null")
    match = F.struct("model", "i", (-F.col("k")).alias("nk"), "k", "label", "sentence", "begin", "end")
    grouped = hits.groupBy("row_uid").agg(
        F.any_value("row", F.lit(True)).alias("row"),
        F.sort_array(F.collect_list(F.when(F.col("model").isNotNull(), match))).alias("ms"),
    ).where(F.size("ms") > 0).select("row_uid", "row.*", "ms")
    return grouped.withColumn("ms", pick_leftmost_longest(F.col("ms")))


def match_names(toks: DataFrame, model: DataFrame, keep=()) -> DataFrame:
    """As :func:`match_rows` without ``contents``; each match has its ``chunk`` of the text.

    A small lexicon is looked up inside the row, without a shuffle.  For a larger one only
    matches are grouped, so neither texts nor rows without a match are shuffled.
    ``keep`` should be small.
    """
    known = small_lexicon(model)
    n_max = longest_term(model, known)
    if known is not None:
        # Rows without a match give nothing to explode.
        some = F.filter(F.array(matches_in_row(known, n_max)), lambda ms: F.size(ms) > 0)
        return toks.select("row_uid", *keep, F.explode(some).alias("ms"))
    spans = candidate_ngrams(F.col("tokens"), F.col("lw"), n_max)
    lex = bounded_broadcast(model.select(F.col("term").alias("key"), "model", "label"), row_bytes=96)
    chunk = F.substring(F.col("contents"), F.col("c.begin") + 1, F.col("c.end") - F.col("c.begin") + 1)
    hits = toks.select("row_uid", *keep, "contents", F.explode(spans).alias("c")).select("row_uid", *keep, "c.*", chunk.alias("chunk")).join(lex, "key")
    match = F.struct("model", "i", (-F.col("k")).alias("nk"), "k", "label", "sentence", "begin", "end", "chunk")
    grouped = hits.groupBy("row_uid").agg(*[F.any_value(c).alias(c) for c in keep], F.sort_array(F.collect_list(match)).alias("ms"))
    return grouped.withColumn("ms", pick_leftmost_longest(F.col("ms"), _MATCH_TYPE[:-2] + ",chunk:string>>"))


def entity_names(rows: DataFrame, model: DataFrame, keep=("ids",)) -> DataFrame:
    """``keep..., model, chunk, ner_label`` per chunk, as :func:`entity_chunks` finds them."""
    m = match_names(tokenized_rows(rows, keep), model, keep).select(*keep, F.explode("ms").alias("m"))
    return m.select(*keep, "m.model", "m.chunk", F.col("m.label").alias("ner_label"))


def entity_chunks(rows: DataFrame, model: DataFrame, keep=("ids",), clean: bool = True) -> DataFrame:
    """One row per chunk per model: ``keep..., contents, model, sentence, begin,
    end, chunk, ner_label``; repeated rows repeat chunks."""
    keep = tuple(keep)
    toks = tokenized_rows(rows, keep, clean)
    m = match_rows(toks, model, keep)
    return m.select("row_uid", *keep, "contents", F.explode("ms").alias("m")).select(
        *keep,
        "contents",
        F.col("m.model").alias("model"),
        F.col("m.sentence").alias("sentence"),
        F.col("m.begin").alias("begin"),
        F.col("m.end").alias("end"),
        F.substring(F.col("contents"), F.col("m.begin") + 1, F.col("m.end") - F.col("m.begin") + 1).alias("chunk"),
        F.col("m.label").alias("ner_label"),
    )


def tag_array(matches: Column, n_tokens: Column) -> Column:
    """One tag per token from the matches of one model, which are in text order and don't
    overlap: those of the gaps and matches between, one after the other."""
    outside = lambda n: F.array_repeat(F.lit("O"), F.greatest(n, F.lit(0)))
    ends = F.concat(F.array(F.lit(0)), F.transform(matches, lambda x: x["i"] + x["k"]))
    tagged = lambda x, start: F.concat(
        outside(x["i"] - start), F.array(F.concat(F.lit("B-"), x["label"])), F.array_repeat(F.concat(F.lit("I-"), x["label"]), x["k"] - 1)
    )
    return F.concat(
        F.flatten(F.zip_with(matches, F.slice(ends, F.lit(1), F.size(matches)), tagged)),
        outside(n_tokens - F.element_at(ends, -1)),
    )


def matched_tokens(rows: DataFrame, model: DataFrame, keep=()) -> DataFrame:
    """``row_uid, keep..., contents, tokens, lw, ms`` of every row with non-null text;
    ``ms`` is empty where nothing matches."""
    keep = tuple(keep)
    c = rows.where(F.col("contents").isNotNull()).withColumn("contents", T.strip_quotes(F.col("contents")))
    toks = (
        spread(c.select(*keep, "contents", F.monotonically_increasing_id().alias("row_uid")), "row_uid")
        .withColumn("tokens", T.tokens(F.col("contents")))
        .withColumn("lw", F.transform("tokens", lambda t: F.lower(t["result"])))
    )
    known = small_lexicon(model)
    if known is not None:
        return toks.withColumn("ms", matches_in_row(known, longest_term(model, known)))
    m = match_names(toks, model).select("row_uid", "ms")
    return toks.join(m, "row_uid", "left").withColumn("ms", F.coalesce(F.col("ms"), F.array()))


def bio_tags(rows: DataFrame, model: DataFrame, keep=("ids",)) -> DataFrame:
    """One row per non-null-text row with ``tags``: one BIO tag per token of the one model."""
    return matched_tokens(rows, model, keep).select(*keep, "contents", tag_array(F.col("ms"), F.size("tokens")).alias("tags"))
