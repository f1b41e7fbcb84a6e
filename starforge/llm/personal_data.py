"""Personal data in texts: fixed patterns, plus identifiers discovered by their contexts.

Addresses, card and phone numbers that follow a fixed form are found by patterns
and checks of their digits. They also serve as seeds: the words that stand before
them induce lexical patterns ("reach me at ..."), and other tokens with digits
that stand in the same places are instances of those patterns. Each place has a
pattern of one word and one of two, so that a label is found whatever stands before
it. Patterns and instances form a graph over the whole corpus. Rounds of scoring pass
confidence from known instances to patterns, and from trusted patterns to their
instances in other contexts; tokens in places of trusted patterns become spans of
kind ``id``.

All text work is done by built-in expressions. What the rounds handle are counts
per pattern and token, not texts. Null texts have no spans, equal texts have equal
spans, and extra columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.expressions import let, or_empty, temp, text_key
from starforge.session import cut_lineage

# Possessive quantifiers and looks behind let each pattern fail at once inside a
# run of its characters, so that long runs cost linear time.
LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = f"(?:\\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++"
IP = "[0-9](?<![0-9]{2})[0-9]*+(?:\\.[0-9]++){3}"
CARD = "[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){13,}+"
PHONE = "\\+[0-9][ ().0-9-]+[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "id")

#: A token of six characters or more that holds a digit.
TOKEN = "(?<![A-Za-z0-9@._+-])(?=[A-Za-z@._+-]{0,24}[0-9])[A-Za-z0-9@._+-]{6,}+"
#: The end of a text up to a token: one or two words and what stands between them and the token.
CONTEXT = "((?:\\S+\\s+){1,2}\\S*)$"
LAST_WORD = "(\\S+\\s+\\S*)$"
CONTEXT_CHARS = 48


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def is_ip(match: Column) -> Column:
    return match.rlike(f"^{BYTE}(?:\\.{BYTE}){{3}}$")


def is_card(match: Column) -> Column:
    return let(digits(match), lambda d: F.length(d).between(14, 19) & F.call_function("luhn_check", d))


def is_phone(match: Column) -> Column:
    return F.length(digits(match)).between(10, 15)


#: For each kind with a fixed form: its pattern, a pattern that any text with a match has, and the check of a match.
FORMS = {
    "email": (EMAIL, "@", lambda match: F.lit(True)),
    "ip": (IP, "[0-9]\\.[0-9]", is_ip),
    "card": (CARD, "[0-9][ -]?[0-9]", is_card),
    "phone": (PHONE, "\\+[0-9]", is_phone),
}


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap: an array of (start, end, match), in characters.

    The gaps between matches come from splitting the text by the same pattern;
    running sums of both lengths give the places.
    """
    def place(pairs: Column) -> Column:
        def step(done: Column, pair: Column) -> Column:
            start = done["at"] + F.length(pair["gap"])
            end = start + F.length(pair["match"])
            span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"))
            return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

        nothing = F.struct(F.lit(0).alias("at"), F.expr(
            "cast(array() as array<struct<start:int,end:int,match:string>>)").alias("spans"))
        return F.aggregate(pairs, nothing, step, lambda done: done["spans"])

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(found, lambda ms: place(F.zip_with(
        ms, F.slice(F.split(text, pattern, -1), 1, F.size(ms)),
        lambda m, g: F.struct(m.alias("match"), g.alias("gap")))))


def span(start: Column, end: Column, kind: str) -> Column:
    """(start, rank, end): sorting an array of these puts spans in order."""
    return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"))


NO_SPANS = "cast(array() as array<struct<start:int,rank:int,end:int>>)"


def form_spans(text: Column) -> Column:
    """Spans of all kinds with a fixed form, in order."""
    def of_kind(kind: str) -> Column:
        pattern, sign, check = FORMS[kind]
        kept = F.filter(matches(text, pattern), lambda m: check(m["match"]))
        spans = F.transform(kept, lambda m: span(m["start"], m["end"], kind))
        return F.when(text.rlike(sign), spans).otherwise(F.expr(NO_SPANS))

    return F.sort_array(F.concat(*[of_kind(kind) for kind in FORMS]))


def occurrences(docs: DataFrame, text: str) -> DataFrame:
    """Each seed and each other token with a digit, once for each pattern: the last word before it, and the last two.

    ``label`` is the pattern of one word at that place.
    """
    body = or_empty(F.col(text))
    held = docs.select(text_key(F.col(text)).alias("key"), body.alias("body")).filter(F.col("body").rlike("[0-9@]"))
    held = held.withColumn("seeds", form_spans(F.col("body")))
    tokens = F.filter(matches(F.col("body"), TOKEN), lambda m: ~F.exists(
        F.col("seeds"), lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))

    def row(start: Column, end: Column, known: bool) -> Column:
        begin = F.greatest(start - CONTEXT_CHARS, F.lit(0))
        before = F.substring(F.col("body"), begin + 1, start - begin)
        return F.struct(start.alias("start"), end.alias("end"), F.lit(known).alias("known"),
                        F.lower(F.regexp_extract(before, CONTEXT, 1)).alias("pattern"),
                        F.xxhash64(F.substring(F.col("body"), start + 1, end - start)).alias("instance"))

    every = F.concat(F.transform("seeds", lambda s: row(s["start"], s["end"], True)),
                     F.transform(tokens, lambda m: row(m["start"], m["end"], False)))
    found = held.select("key", F.inline(every)).filter(F.col("pattern") != "")
    found = found.withColumn("label", F.regexp_extract("pattern", LAST_WORD, 1))
    return found.withColumn("pattern", F.explode(F.array_distinct(F.array("pattern", "label"))))


def trusted_patterns(found: DataFrame, min_instances: int, min_confidence: float, rounds: int) -> DataFrame:
    """Patterns whose instances are known, or stand in places of other trusted patterns too.

    A pattern's confidence is the mean score of its distinct instances. A known
    instance scores 1; another one the highest confidence of its trusted patterns with
    another label, or 0. A pattern thus never confirms itself, nor do the patterns of
    one and two words at the same places confirm each other. Patterns with fewer
    instances than ``min_instances`` are left out.
    """
    edges = found.groupBy("pattern", "label", "instance").agg(F.max(F.col("known").cast("double")).alias("score"))
    usable = edges.groupBy("pattern").agg(F.count("*").alias("n")).filter(F.col("n") >= min_instances).select("pattern")
    edges = cut_lineage(edges.join(usable, "pattern", "left_semi"))

    def trusted(scored: DataFrame) -> DataFrame:
        return (scored.groupBy("pattern").agg(F.avg("score").alias("confidence"))
                .filter(F.col("confidence") >= min_confidence))

    scored = edges
    best_first = Window.partitionBy("instance").orderBy(F.desc("confidence"), "label")
    for _ in range(rounds):
        # The two best labels of an instance suffice: one of them is not the judged pattern's.
        offers = (edges.join(trusted(scored), "pattern").groupBy("instance", "label").agg(F.max("confidence").alias("confidence"))
                  .withColumn("place", F.row_number().over(best_first)).filter("place <= 2")
                  .groupBy("instance").agg(F.max(F.when(F.col("place") == 1, F.col("label"))).alias("best_label"),
                                           F.max("confidence").alias("best"),
                                           F.max(F.when(F.col("place") == 2, F.col("confidence"))).alias("second")))
        offer = F.when(F.col("label") == F.col("best_label"), F.col("second")).otherwise(F.col("best"))
        scored = cut_lineage(edges.join(offers, "instance", "left").select(
            "pattern", "label", "instance", F.greatest("score", offer).alias("score")))
    return trusted(scored).select("pattern")


def discovered_spans(docs: DataFrame, text: str = "text", min_instances: int = 20,
                     min_confidence: float = 0.8, rounds: int = 3) -> DataFrame:
    """(key, spans): for each text key, the tokens that trusted patterns point at."""
    found = cut_lineage(occurrences(docs, text))
    trusted = trusted_patterns(found, min_instances, min_confidence, rounds)
    return (found.filter(~F.col("known")).join(trusted, "pattern", "left_semi")
            .groupBy("key").agg(F.collect_set(span(F.col("start"), F.col("end"), "id")).alias("spans")))


def add_personal_spans(docs: DataFrame, text: str = "text", **settings) -> DataFrame:
    """Adds ``form_spans`` and ``personal_spans``: arrays of (start, rank, end) in order.

    The first has the kinds with a fixed form only, the second also the identifiers
    that :func:`discovered_spans` adds with its ``settings``. ``rank`` is the place
    of the kind in ``KINDS``; characters are counted from 0, the end is exclusive.
    """
    key = temp("key")
    more = discovered_spans(docs, text, **settings).select(F.col("key").alias(key), F.col("spans").alias(temp("more")))
    out = docs.withColumns({key: text_key(F.col(text)), "form_spans": form_spans(or_empty(F.col(text)))})
    return out.join(more, key, "left").withColumn("personal_spans", F.sort_array(F.concat(
        "form_spans", F.coalesce(temp("more"), F.expr(NO_SPANS))))).drop(key, temp("more"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["rank"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span, or run of overlapping spans, replaced by its kind, as in ``<EMAIL>``."""
    names = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])

    def step(done: Column, s: Column) -> Column:
        fresh = s["start"] >= done["at"]
        piece = F.concat(F.substring(text, done["at"] + 1, s["start"] - done["at"]), names[s["rank"]])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(done["parts"], F.array(piece))).otherwise(done["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))).otherwise(text)
