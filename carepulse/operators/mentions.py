"""Reports that relate the entities, handles and links within one tweet.

All start from ``mentioned_rows``: one row per tweet that holds an entity, with all its
matches in one array.  What stands together in a tweet is thus found without a join;
only small records of names leave the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions import text as T
from carepulse.operators import lexicon as L
from carepulse.session import work_root

# Words that deny a problem named right after them.
DENIALS = ("no", "not", "never", "without")


def mentioned_rows(rows: DataFrame, model: DataFrame, keep=(), extra: dict[str, Column] | None = None) -> DataFrame:
    """``row_uid, keep..., found`` of every row with a match.

    ``found`` lists ``model, label, entity, sentence, begin, end, i`` (number of its first
    token) in the order of models and text; ``entity`` is the chunk in lower case with
    white-space runs as one space.  ``extra`` adds columns computed from ``tokens``, which
    should be small, as they travel with the row.
    """
    extra = extra or {}
    toks = L.tokenized_rows(rows, keep)
    for name, column in extra.items():
        toks = toks.withColumn(name, column)
    names = (*keep, *extra)
    found = F.transform("ms", lambda m: F.struct(
        m["model"].alias("model"), m["label"].alias("label"), T.normalize_entity(m["chunk"]).alias("entity"),
        m["sentence"].alias("sentence"), m["begin"].alias("begin"), m["end"].alias("end"), m["i"].alias("i")))
    return L.match_names(toks, model, names).select("row_uid", *names, found.alias("found"))


def entities(model: str, label: str | None = None) -> Column:
    """The distinct entities of one model, and label, in a row of ``mentioned_rows``."""
    own = F.filter("found", lambda m: (m["model"] == model) & (F.lit(True) if label is None else m["label"] == label))
    return F.array_distinct(F.transform(own, lambda m: m["entity"]))


def handles(tokens: str = "tokens") -> Column:
    """The distinct accounts, in lower case, that the tokens mention."""
    own = F.filter(F.col(tokens), lambda t: t["result"].startswith("@") & (F.length(t["result"]) > 1))
    return F.array_distinct(F.transform(own, lambda t: F.lower(t["result"])))


def links(tokens: str = "tokens") -> Column:
    """The distinct web links among the tokens."""
    own = F.filter(F.col(tokens), lambda t: t["result"].startswith("http://") | t["result"].startswith("https://"))
    return F.array_distinct(F.transform(own, lambda t: t["result"]))


def drug_regimens(rows: DataFrame, model: DataFrame) -> DataFrame:
    """``drug, ner_label, detail, mentions``: what is said with each drug about how it is taken.

    A dosage, frequency or route belongs to the drug of its sentence with the fewest
    characters between, the earlier one on a tie; without a drug in the sentence it is
    left out.
    """
    # Matches of one model don't overlap, so the nearest drug is the last one before or
    # the first one after.  The rows are dealt by row_uid already.
    spans = mentioned_rows(rows, model.where("model = 'posology'")).select("row_uid", F.explode("found").alias("m")).select("row_uid", "m.*")
    drug = F.when(F.col("label") == "DRUG", F.struct("begin", "end", "entity"))
    sentence = Window.partitionBy("row_uid", "sentence")
    nearest = lambda order: F.last(drug, ignorenulls=True).over(sentence.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    sided = spans.withColumn("before", nearest(F.col("begin"))).withColumn("after", nearest(F.col("begin").desc()))
    gap_before, gap_after = F.col("begin") - F.col("before.end"), F.col("after.begin") - F.col("end")
    owner = F.when(F.col("after").isNull() | (gap_before <= gap_after), F.col("before.entity")).otherwise(F.col("after.entity"))
    return (
        sided.where("label in ('DOSAGE', 'FREQUENCY', 'ROUTE')").withColumn("drug", owner).where("drug is not null")
        .groupBy("drug", F.col("label").alias("ner_label"), F.col("entity").alias("detail")).agg(F.count(F.lit(1)).alias("mentions"))
    )


def drug_safety_signals(rows: DataFrame, model: DataFrame) -> DataFrame:
    """``drug, problem, tweets, ratio``: drugs named with a problem more often than others are.

    Only tweets that name a drug count.  ``ratio`` is the proportional reporting ratio:
    the problem's share among the drug's tweets over its share among the others; null if
    no other tweet names the problem.
    """
    work_root(rows.sparkSession)
    named = mentioned_rows(rows, model.where("model in ('posology', 'clinical')")).select(
        entities("posology", "DRUG").alias("drugs"), entities("clinical", "PROBLEM").alias("problems")).where("size(drugs) > 0")
    # A null stands for any drug or problem, so one count gives the pairs and their totals.
    with_any = lambda c: F.concat(F.col(c), F.array(F.lit(None).cast("string")))
    table = (
        named.select(F.explode(with_any("drugs")).alias("drug"), "problems").select("drug", F.explode(with_any("problems")).alias("problem"))
        .groupBy("drug", "problem").agg(F.count(F.lit(1)).alias("tweets")).checkpoint()
    )
    total = table.where("drug is null and problem is null").first()
    n = F.lit(total.tweets if total else 0)
    by_drug = table.where("drug is not null and problem is null").select("drug", F.col("tweets").alias("a"))
    by_problem = table.where("drug is null and problem is not null").select("problem", F.col("tweets").alias("p"))
    b, c = F.col("p") - F.col("tweets"), n - F.col("a")
    return table.join(by_drug, "drug").join(by_problem, "problem").select(
        "drug", "problem", "tweets", F.when(b > 0, (F.col("tweets") / F.col("a")) / (b / c)).alias("ratio"))


def entity_cooccurrence(rows: DataFrame, model: DataFrame) -> DataFrame:
    """``batch_date, model_a, entity_a, model_b, entity_b, tweets``: entities of different
    models in one tweet.  A tweet counts once for each pair."""
    named = mentioned_rows(rows, model, ("batch_date",)).select("batch_date", F.array_distinct(F.transform("found", lambda m: F.struct(m["model"].alias("model"), m["entity"].alias("entity")))).alias("e"))
    a = named.select("batch_date", "e", F.explode("e").alias("a"))
    partners = F.filter("e", lambda b: (b["model"] > F.col("a.model")) & (b["entity"] != F.col("a.entity")))
    return (
        a.select("batch_date", "a", F.explode(partners).alias("b"))
        .groupBy("batch_date", F.col("a.model").alias("model_a"), F.col("a.entity").alias("entity_a"), F.col("b.model").alias("model_b"), F.col("b.entity").alias("entity_b"))
        .agg(F.count(F.lit(1)).alias("tweets"))
    )


def denied_problems(rows: DataFrame, model: DataFrame, cues=DENIALS, reach: int = 5) -> DataFrame:
    """``problem, mentions, denied``: how often a problem is named, and how often denied.

    A mention is denied by one of the ``cues`` before it in its sentence, with at most
    ``reach`` tokens between.
    """
    place = F.transform("tokens", lambda t, i: F.struct(t["sentence"].alias("sentence"), i.alias("i"), F.lower(t["result"]).isin(list(cues)).alias("cue")))
    found = mentioned_rows(rows, model.where("model = 'clinical'"), extra={"cues": F.filter(place, lambda t: t["cue"])})
    near = lambda m: lambda c: (c["sentence"] == m["sentence"]) & (c["i"] < m["i"]) & (m["i"] - c["i"] <= reach + 1)
    m = F.col("m")
    return (
        found.select("cues", F.explode("found").alias("m")).where("m.label = 'PROBLEM'")
        .select(F.col("m.entity").alias("problem"), F.exists("cues", near(m)).alias("denied"))
        .groupBy("problem").agg(F.count(F.lit(1)).alias("mentions"), F.count_if("denied").alias("denied"))
    )


def disease_opinion_leaders(rows: DataFrame, model: DataFrame, top: int = 10) -> DataFrame:
    """``disease, position, handle, supporters``: the accounts that most authors point to
    in tweets about a disease, ties included."""
    own = F.lower("ids")
    found = mentioned_rows(rows.where("ids is not null"), model.where("model = 'diseases'"), ("ids",), {"handles": handles()})
    pointed = found.select(own.alias("author"), F.explode(F.array_remove("handles", own)).alias("handle"), entities("diseases").alias("diseases"))
    counts = (
        pointed.select("author", "handle", F.explode("diseases").alias("disease")).distinct()
        .groupBy("disease", "handle").agg(F.count(F.lit(1)).alias("supporters"))
    )
    place = F.rank().over(Window.partitionBy("disease").orderBy(F.col("supporters").desc())).cast("int")
    return counts.withColumn("position", place).where(F.col("position") <= top).select("disease", "position", "handle", "supporters")


def disease_link_sources(rows: DataFrame, model: DataFrame, link_hosts: DataFrame) -> DataFrame:
    """``disease, host, tweets, authors``: the sites cited in tweets about each disease.

    ``link_hosts`` (``link, host``) tells where links lead.  A tweet counts once for each
    host, however many of its links lead there.
    """
    found = mentioned_rows(rows, model.where("model = 'diseases'"), ("ids",), {"links": links()})
    cited = found.where("size(links) > 0").select("row_uid", F.lower("ids").alias("author"), entities("diseases").alias("diseases"), F.explode("links").alias("link"))
    # A link may stand in a third of all tweets, so its tweets are dealt over many tasks,
    # and each of its hosts is sent to all of them.
    parts = 32
    hosts = link_hosts.distinct().withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    met = cited.withColumn("part", F.pmod(F.xxhash64("row_uid"), F.lit(parts)).cast("int")).join(hosts, ["link", "part"])
    once = met.groupBy("row_uid", "host").agg(F.any_value("author").alias("author"), F.any_value("diseases").alias("diseases"))
    return once.select("author", "host", F.explode("diseases").alias("disease")).groupBy("disease", "host").agg(
        F.count(F.lit(1)).alias("tweets"), F.countDistinct("author").alias("authors"))


def database_disease_coverage(records: DataFrame, model: DataFrame) -> DataFrame:
    """``disease, database, tweets, share``: which databases supply the tweets about a disease.

    ``records`` has ``database`` and ``contents``; ``share`` is of all the disease's tweets.
    """
    found = mentioned_rows(records, model.where("model = 'diseases'"), ("database",))
    counts = found.select("database", F.explode(entities("diseases")).alias("disease")).groupBy("disease", "database").agg(F.count(F.lit(1)).alias("tweets"))
    return counts.withColumn("share", F.col("tweets") / F.sum("tweets").over(Window.partitionBy("disease")))


def pseudonym(handle: Column, key: str) -> Column:
    """A stable stand-in for an account, the same for all case variants of its handle."""
    return F.concat(F.lit("@"), F.sha2(F.concat(F.lit(key), F.lower(handle)), 256))


def deidentified(rows: DataFrame, key: str) -> DataFrame:
    """``batch_date, author, stakeholder_categories, contents`` with pseudonyms for accounts.

    Only whole tokens that are handles change; every other character of the quote-cleaned
    text stays.
    """
    def replaced(piece: Column) -> Column:
        token = T.ltrim_ws(piece)
        lead = F.substring(piece, F.lit(1), F.length(piece) - F.length(token))
        return F.when(token.startswith("@") & (F.length(token) > 1), F.concat(lead, pseudonym(token, key))).otherwise(piece)

    text = F.col("text")
    # The pieces tile the text up to its last white space.
    rest = F.substring(text, F.length(F.rtrim(text, F.lit(T.WHITESPACE))) + 1, F.length(text))
    contents = F.concat(F.array_join(F.transform(F.regexp_extract_all(text, F.lit(T.TOKEN_PATTERN), 0), replaced), ""), rest)
    return rows.withColumn("text", T.strip_quotes(F.col("contents"))).select(
        "batch_date", pseudonym(F.col("ids"), key).alias("author"), "stakeholder_categories", contents.alias("contents"))
