"""Personal identifiers in texts: fixed patterns, widened by bootstrapped contexts.

The base finds emails, IP addresses, card and phone numbers by their form.  These finds are the
seeds of a bootstrap: the words around them form lexical patterns, and whatever else stands in the slot
of a pattern, other than plain words, is an instance still to be judged.  Patterns and instances make a graph over which scores
spread for a few rounds.  A pattern is as good as the mean score of its distinct instances, and an
instance is as good as its best pattern.  Confident patterns with enough distinct seeds then
contribute the identifiers that no fixed pattern describes, each with the kind of its pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.tables import let, store

#: Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
LEAST_SEEDS = 3
CONFIDENCE = 0.8
CONTEXT_CHARS = 48

# Possessive quantifiers and the look-behinds keep matching linear in the text's length; neither
# changes what is found, because a match may start anywhere in a run or nowhere.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Number-like strings of other forms: local phone numbers, account and document numbers.
NUMBER = r"(?<![A-Za-z0-9.+@-])(?:[A-Z]{1,3}[0-9]|[0-9(][0-9])[0-9().\x20/-]{4,40}[0-9](?![A-Za-z0-9@])"
# Words, also joined by hyphens or apostrophes, and emails, which have their own pattern.
_KNOWN = (r"\p{L}{1,40}+(?:[-'\u2019]\p{L}{1,40}+){0,5}+[^\p{L}\p{N}\s]{0,8}+(?!\S)"
          r"|[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}+\.[A-Za-z0-9-]")
#: Any other token of six characters or more, without the punctuation around it; shorter ones are mostly times and amounts.
TOKEN = (rf"(?<![^\s(\[<\"'=,;])(?!{_KNOWN})[\p{{L}}\p{{N}}:](?:(?!{NUMBER})[^\s<>\"]){{4,120}}[\p{{L}}\p{{N}}]"
         r"(?=[^\p{L}\p{N}\s]{0,8}+(?!\S))")
OTHER = f"{NUMBER}|{TOKEN}"


def find(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as structs of ``start``, ``end`` (in characters, end exclusive) and ``value``."""
    # The text between the matches gives the distance from one to the next.
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(matches.alias("value"), F.transform(between, F.length).alias("gap"))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("found"))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(pair["value"].isNull(), done["found"]).otherwise(F.concat(done["found"], F.array(span))).alias("found"))

    return F.aggregate(pairs, nothing, add, lambda done: done["found"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


def _is_card(value: Column) -> Column:
    """12 to 19 digits whose Luhn sum is a multiple of ten."""

    def luhn(digits: Column) -> Column:
        size = F.length(digits)
        each = F.transform(F.sequence(F.lit(1), size), lambda i: let(
            F.substring(digits, i, F.lit(1)).cast("int") * F.when((size - i) % 2 == 1, 2).otherwise(1),
            lambda d: F.when(d > 9, d - 9).otherwise(d)))
        return size.between(12, 19) & (F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0)

    return let(_digits(value), lambda d: F.when(F.length(d).between(12, 19), luhn(d)).otherwise(False))


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _with_context(text: Column, spans: Column, kind: str) -> Column:
    """The spans with their kind and the nearest words: the one before, the two before, the one after."""

    def around(s: Column) -> Column:
        begin = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.lower(F.substring(text, begin + 1, s["start"] - begin))
        after = F.lower(F.substring(text, s["end"] + 1, F.lit(CONTEXT_CHARS)))
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value"),
                        F.regexp_extract(before, r"(\p{L}{1,30})\P{L}*$", 1).alias("previous"),
                        F.regexp_extract(before, r"(\p{L}{1,30}[^\p{L}0-9]{1,3}\p{L}{1,30})\P{L}*$", 1).alias("previous_two"),
                        F.regexp_extract(after, r"^\P{L}*(\p{L}{1,30})", 1).alias("next"))

    return F.transform(spans, around)


def _spans(text: Column) -> Column:
    """All base spans and the strings still to be judged, which have the kind "other"."""
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    email = F.when(F.contains(text, F.lit("@")), find(text, EMAIL)).otherwise(none)
    ip = F.when(text.rlike(r"[0-9]\.[0-9]+\.[0-9]"), F.filter(find(text, IP), lambda s: _is_ip(s["value"]))).otherwise(none)
    card = F.when(text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}"), F.filter(find(text, CARD), lambda s: _is_card(s["value"]))).otherwise(none)
    phone = F.when(F.contains(text, F.lit("+")), F.filter(find(text, PHONE), lambda s: _is_phone(s["value"]))).otherwise(none)
    other = find(text, OTHER)
    kinds = zip((*KINDS, "other"), (email, ip, card, phone, other))
    return F.concat(*(_with_context(text, spans, kind) for kind, spans in kinds))


def _contexts(spans: DataFrame) -> DataFrame:
    """A row for each pattern that a span's surroundings fit."""
    patterns = F.array(F.when(F.col("previous_two") != "", F.concat(F.col("previous_two"), F.lit(" _"))),
                       F.when((F.col("previous") != "") & (F.col("next") != ""), F.concat_ws(" _ ", "previous", "next")))
    return spans.select("*", F.explode(patterns).alias("pattern")).where("pattern IS NOT NULL")


def discover(spans: DataFrame, rounds: int = ROUNDS, least_seeds: int = LEAST_SEEDS, confidence: float = CONFIDENCE) -> DataFrame:
    """``kind, value`` of the strings of kind "other" that confident patterns hold for an identifier."""
    graph = _contexts(spans).select("kind", "value", "pattern").distinct()
    seeds = graph.where("kind != 'other'")
    strong = seeds.groupBy("pattern", F.col("kind").alias("as")).agg(F.count("*").alias("seeds")).where(F.col("seeds") >= least_seeds)
    # Counts stand in for the seeds, whose score stays 1; only the strings to be judged remain as nodes.
    size = graph.groupBy("pattern").agg(F.count("*").alias("size"))
    patterns = strong.join(size, "pattern")
    edges = store(graph.where("kind = 'other'").select("pattern", "value").join(patterns, "pattern"), "identifier-graph")
    scores = edges.select("value", "as", F.lit(0.0).alias("score")).distinct()
    for _ in range(rounds):
        means = (edges.join(scores, ["value", "as"]).groupBy("pattern", "as", "seeds", "size")
                 .agg(((F.sum("score") + F.first("seeds")) / F.first("size")).alias("mean")))
        scores = (edges.select("pattern", "as", "value").join(means, ["pattern", "as"])
                  .groupBy("value", "as").agg(F.max("mean").alias("score")))
    return scores.where(F.col("score") >= confidence).groupBy("value").agg(F.max_by("as", F.struct("score", "as")).alias("found"))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, base, found``, one row per row of ``docs``: spans of the fixed patterns, and those that contexts add.

    Spans are structs of ``start``, ``end`` (characters, end exclusive), ``kind`` and ``value``, in order
    of start and then kind.  Added spans overlap no base span.  NULL and empty texts have none.  An
    empty table gives an empty result; further columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = store(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                             _spans(text).alias("spans")), "identifier-spans")
    own = F.filter("spans", lambda s: s["kind"] != "other")
    free = F.filter("spans", lambda s: (s["kind"] == "other") & ~F.exists(
        "spans", lambda b: (b["kind"] != "other") & (b["start"] < s["end"]) & (s["start"] < b["end"])))
    rows = rows.select("row", "doc_id", own.alias("base"), free.alias("free"))
    spans = rows.select("row", F.inline(F.concat("base", "free")))
    added = (spans.where("kind = 'other'").join(discover(spans), "value").groupBy("row")
             .agg(F.collect_list(F.struct("start", "end", F.col("found").alias("kind"), "value")).alias("found")))
    return rows.join(added, "row", "left").select("doc_id", ordered(F.col("base")).alias("base"), ordered(F.col("found")).alias("found"))


def ordered(spans: Column) -> Column:
    """Spans by start and then kind as listed, without their context."""
    kinds = F.array(*map(F.lit, KINDS))
    keyed = F.transform(F.coalesce(spans, F.array()), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("rank"), s["end"].alias("end"),
        s["kind"].alias("kind"), s["value"].alias("value")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["value"].alias("value")))
