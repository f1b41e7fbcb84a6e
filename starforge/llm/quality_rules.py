"""Rule-based quality filter: repetition rules plus distance to language references.

A document is measured by built-in expressions alone, in one pass over the text;
the measures are kept in the shared checkpoint folder, as they are read twice.
Repetition rules reject texts that are too short or say the same thing
again and again. What passes them is compared with references of each language:
the shares of character classes (capitals, digits, white space, symbols, punctuation,
all others) and of each language's common words and all other words, both summed
over the whole corpus. The Jensen-Shannon distance to the closest reference decides,
so that a list of words without any common one lies far from every reference. A
text too short for a stable histogram skips that comparison, and one in a language
without common words to compare skips that of words.

Null texts count as empty and are rejected. Repeated rows are judged alike, and
extra columns pass through.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.expressions import GAP, kept_length, let, or_empty, temp
from starforge.session import cut_lineage

#: Frequent short words of each language; their use tells running text from lists and noise.
COMMON_WORDS = {
    "de": ("der", "die", "das", "und", "in", "zu", "den", "ist", "von", "mit"),
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "se", "del", "las"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une"),
}

SYMBOLS = "#*$%&|<>"
PUNCTUATION = ".,;:!?()'\""
CLASSES = ("capital", "digit", "space", "symbol", "punctuation", "other")


def words(text: Column) -> Column:
    """Runs of characters other than white space."""
    return F.array_remove(F.split(or_empty(text), GAP), "")


def repeated_window_words(tokens: Column) -> Column:
    """Number of words inside windows of 8 words that the text holds twice or more.

    Windows are compared by 64-bit hashes. They are sorted only where some repeat,
    so that the cost stays near-linear in the text's length.
    """
    window = 8

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(rows: Column) -> Column:
            same = F.filter(rows, lambda x, j: F.coalesce(F.get(rows, j - 1)["h"] == x["h"], F.lit(False))
                            | F.coalesce(F.get(rows, j + 1)["h"] == x["h"], F.lit(False)))
            return F.sort_array(F.transform(same, lambda x: x["i"]))

        def total(places: Column) -> Column:
            steps = F.transform(places, lambda p, j: F.least(
                F.lit(window), F.coalesce(F.get(places, j + 1) - p, F.lit(window))))
            return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

        return let(let(ordered, repeated), total)

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(0)

    def wider(hashes: Column, step: int) -> Column:
        """Hashes of windows twice as wide: each joined with the one ``step`` words on."""
        return let(hashes, lambda h: F.zip_with(
            F.slice(h, 1, F.size(h) - step), F.slice(h, step + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))

    def windows(ws: Column) -> Column:
        hashes, step = F.transform(ws, lambda w: F.xxhash64(w)), 1
        while step < window:
            hashes, step = wider(hashes, step), 2 * step
        return hashes

    return let(tokens, lambda ws: F.when(F.size(ws) >= window, let(windows(ws), count)).otherwise(0))


def duplicate_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(or_empty(text), "\n"), lambda x: x.rlike("[^ \\t-\\r]"))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)


def measure(docs: DataFrame, text: str = "text",
            lexicon: Mapping[str, Sequence[str]] = COMMON_WORDS) -> DataFrame:
    """Adds the quality measures of each document, in one pass and without a shuffle.

    New columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, and the histograms ``class_counts`` (array) and
    ``word_counts`` (an array for each language of ``lexicon``, in its order: the
    number of each of its words, then of all others).
    Columns of those names in ``docs`` are replaced.
    """
    body, token, common = or_empty(F.col(text)), F.col(temp("words")), F.col(temp("common"))
    every = sorted({w for ws in lexicon.values() for w in ws})
    out = docs.withColumn(temp("words"), words(F.col(text)))
    out = out.withColumns({
        "n_words": F.size(token).cast("long"),
        "word_chars": F.length(F.concat_ws("", token)).cast("long"),
        "n_symbols": kept_length(body, f"[^{SYMBOLS}]+").cast("long"),
        "n_dup_lines": duplicate_lines(F.col(text)).cast("long"),
        "n_repeat_words": repeated_window_words(token).cast("long"),
        temp("capital"): kept_length(body, "\\P{Lu}+"),
        temp("digit"): kept_length(body, "[^0-9]+"),
        temp("punctuation"): kept_length(body, f"[^{PUNCTUATION}]+"),
        temp("common"): F.concat(F.lit(" "), F.array_join(F.filter(token, lambda w: w.isin(every)), "  "), F.lit(" ")),
    })
    marks = [F.col(temp("capital")), F.col(temp("digit")), F.length(body) - F.col("word_chars"),
             F.col("n_symbols"), F.col(temp("punctuation"))]
    uses = [let(F.array(*[(F.length(common) - F.length(F.replace(common, F.lit(f" {w} "), F.lit("")))) / (len(w) + 2)
                          for w in ws]), lambda found: F.concat(found, F.array(F.col("n_words") - total(found))))
            for ws in lexicon.values()]
    out = out.withColumns({
        "class_counts": F.array(*[m.cast("double") for m in [*marks, F.length(body) - sum(marks)]]),
        "word_counts": F.array(*uses),
    })
    return out.drop(*[c for c in out.columns if c.startswith(temp(""))])


def language_references(measured: DataFrame, lang: str = "lang",
                        lexicon: Mapping[str, Sequence[str]] = COMMON_WORDS) -> dict[str, dict[str, list[float]]]:
    """Class and common-word shares of each language of ``lexicon``, over the whole corpus.

    The aggregate has a row for each language of the lexicon at most, so that it
    can go to the driver whatever the corpus size.
    """
    names = list(lexicon)
    own = F.element_at("word_counts", F.array_position(F.array(*[F.lit(n) for n in names]), F.col("l")).cast("int"))
    known = (measured.select(F.col(lang).alias("l"), "class_counts", "word_counts").filter(F.col("l").isin(names))
             .select("l", "class_counts", own.alias("own")))
    sums = [F.sum(F.col("class_counts")[i]).alias(f"c{i}") for i in range(len(CLASSES))]
    sums += [F.sum(F.get("own", F.lit(i))).alias(f"w{i}") for i in range(1 + max(map(len, lexicon.values())))]
    found = {}
    for row in known.groupBy("l").agg(*sums).collect():
        counts = {"classes": [row[f"c{i}"] for i in range(len(CLASSES))],
                  "words": [row[f"w{i}"] for i in range(1 + len(lexicon[row["l"]]))]}
        if sum(counts["classes"]) and sum(counts["words"][:-1]):
            found[row["l"]] = {k: [x / sum(c) for x in c] for k, c in counts.items()}
    return found


def js_distance(counts: Column, reference: Sequence[float]) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of a histogram to a reference."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    ref = F.array(*[F.lit(float(q)) for q in reference])

    def distance(every: Column) -> Column:
        parts = F.zip_with(counts, ref, lambda n, q: let(
            n / every, lambda p: part(p, q) + part(q, p)))
        return F.sqrt(F.greatest(F.lit(0.0), total(parts) / 2))

    return let(total(counts), lambda n: F.when(n > 0, distance(n)).otherwise(1.0))


def beyond_chance(distance: Column, freedom: int, n: Column) -> Column:
    """The distance less what a sample of ``n`` from the reference itself has on average.

    Short texts then meet the same limit as long ones. ``freedom`` is the number of bins less one.
    """
    chance = freedom / (8 * math.log(2)) / F.greatest(n, F.lit(1))
    return F.sqrt(F.greatest(F.lit(0.0), distance * distance - chance))


def judge(measured: DataFrame, lang: str = "lang", lexicon: Mapping[str, Sequence[str]] = COMMON_WORDS,
          min_words: int = 20, max_repeat_percent: int = 30, max_class_distance: float = 0.3,
          max_word_distance: float = 0.18, min_chars: int = 200, min_compared_words: int = 30) -> DataFrame:
    """The documents of :func:`measure` with their verdicts.

    Adds ``base_failed`` (too few words, or too many of them in repeated windows),
    ``class_distance`` and ``word_distance`` (to the closest language reference;
    null for texts under the minimum lengths, that of words also for languages without
    a reference) and ``kept``; drops the histograms.
    The measures are written to the shared checkpoint folder first, so drop what
    is not needed, such as the text, before the call.
    """
    out = cut_lineage(measured)
    far = {"class_distance": F.lit(None).cast("double"), "word_distance": F.lit(None).cast("double")}
    if references := language_references(out, lang, lexicon):
        near = [js_distance(F.col("class_counts"), r["classes"]) for r in references.values()]
        said = [beyond_chance(js_distance(F.col("word_counts")[i], references[k]["words"]), len(lexicon[k]), F.col("n_words"))
                for i, k in enumerate(lexicon) if k in references]
        comparable = (F.col("n_words") >= min_compared_words) & (F.col(lang).isNull() | F.col(lang).isin(list(references)))
        far = {"class_distance": F.when(total(F.col("class_counts")) >= min_chars, F.array_min(F.array(*near))),
               "word_distance": F.when(comparable, F.array_min(F.array(*said)))}
    out = out.withColumns(far | {"base_failed": (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))})
    return out.withColumn("kept", ~F.col("base_failed")
                          & F.coalesce(F.col("class_distance") <= max_class_distance, F.lit(True))
                          & F.coalesce(F.col("word_distance") <= max_word_distance, F.lit(True))
                          ).drop("class_counts", "word_counts")
