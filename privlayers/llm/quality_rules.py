"""Quality rules: counts per document and divergence from language references."""

from __future__ import annotations

import string
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from privlayers.llm.corpus import words
from privlayers.storage import stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
# Classes of characters that are counted; all others, mostly lower-case letters, form one more.
CAPITALS, DIGITS, MARKS, SPACES = string.ascii_uppercase, string.digits, ".,;:!?'\"()-", " \t\n\v\f\r"

# Frequent function words of English, French, German and Spanish prose.
COMMON_WORDS = (
    "the", "of", "and", "to", "is", "that", "in", "for", "with",
    "de", "la", "le", "et", "les", "des", "que", "un",
    "der", "die", "und", "den", "zu", "von", "ein", "nicht",
    "el", "en", "y", "los", "las", "con", "del", "se",
)

# Largest mean of the two Jensen-Shannon distances (0 to 1) from a language reference.
MAX_DISTANCE = 0.2
# Shorter documents have histograms too coarse to judge by.
MIN_WORDS_TO_COMPARE = 50
# Documents that a language needs for a reference of its own, and the most references kept.
MIN_REFERENCE_DOCUMENTS, MAX_REFERENCES = 10, 200


def _repeated_window_words(w: Column) -> Column:
    """Words of array ``w`` that lie in a 3-word window found twice or more."""
    hashes = F.slice(F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))), F.lit(1), F.size(w) - 2)

    def covered(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def repeats(s: Column) -> Column:
            twice = lambda x, k: (x.h == F.get(s, k - 1).h) | (x.h == F.get(s, k + 1).h)
            found = F.filter(s, lambda x, k: F.coalesce(twice(x, k), F.lit(False)))
            starts = F.sort_array(F.transform(found, lambda x: x.i))
            zero = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
            step = lambda a, i: F.struct(i.alias("last"), (a.n + F.least(F.lit(3), i - a["last"])).alias("n"))
            return F.aggregate(starts, zero, step, lambda a: a.n)

        return _let(placed, repeats)

    counted = lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))
    return F.when(F.size(w) < 3, 0).otherwise(_let(hashes, counted)).cast("long")


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def _document_counts(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    classes = {"A": CAPITALS, "0": DIGITS, ".": MARKS, "#": SYMBOLS, " ": SPACES}
    coded = F.translate("text", "".join(classes.values()), "".join(c * len(v) for c, v in classes.items()))
    listed = F.filter(F.transform("w", F.lower), lambda x: x.isin(*COMMON_WORDS))
    tally = lambda c: F.array(*[F.size(c) - F.size(F.array_remove(c, x)) for x in COMMON_WORDS], F.size(c))
    d = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), text.alias("text"))
    d = d.withColumns({"w": words(F.col("text")), "coded": coded})
    d = d.select(
        "id",
        "lang",
        F.size("w").cast("long").alias("n_words"),
        F.length("text").cast("long").alias("n_chars"),
        _repeated_lines(F.col("text")).alias("n_dup_lines"),
        _repeated_window_words(F.col("w")).alias("n_repeat_words"),
        F.array(*[F.length("coded") - F.length(F.replace("coded", F.lit(c))) for c in classes]).alias("kinds"),
        _let(listed, tally).alias("common"),
    )
    n_symbols, n_spaces = F.col("kinds")[3].cast("long"), F.col("kinds")[4]
    return d.withColumns({"n_symbols": n_symbols, "word_chars": F.col("n_chars") - n_spaces})


def _shares(d: DataFrame) -> DataFrame:
    """``d`` with its counts turned into histograms ``characters`` and ``vocabulary`` that add up to 1."""
    common, kinds = F.col("common"), [F.col("kinds")[i] for i in range(4)]
    kinds.append(F.col("word_chars") - reduce(add, kinds))
    rest = F.col("n_words") - common[len(COMMON_WORDS)]
    return d.withColumns(
        {
            "characters": F.array(*[n / F.greatest(F.col("word_chars"), F.lit(1)) for n in kinds]),
            "vocabulary": F.transform(
                F.concat(F.slice(common, 1, len(COMMON_WORDS)), F.array(rest.cast("int"))),
                lambda n: n / F.greatest(F.col("n_words"), F.lit(1)),
            ),
        }
    )


def language_references(shares: DataFrame) -> DataFrame:
    """Mean histograms per language over the documents of ``shares`` that pass the
    base rules: one row per language, with ``characters`` and ``vocabulary``.

    Languages with fewer than ``MIN_REFERENCE_DOCUMENTS`` have none, and only the
    ``MAX_REFERENCES`` largest are kept, so that wrong labels make no references."""
    mean = lambda name, n: F.array(*[F.avg(F.col(name)[i]) for i in range(n)]).alias(name)
    fair = shares.where("not base_failed and lang is not null")
    means = fair.groupBy("lang").agg(
        F.count(F.lit(1)).alias("documents"), mean("characters", 5), mean("vocabulary", len(COMMON_WORDS) + 1)
    )
    return means.where(F.col("documents") >= MIN_REFERENCE_DOCUMENTS).orderBy(F.desc("documents"), "lang").limit(MAX_REFERENCES)


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, of two histograms that each add up to 1."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: part(a, (a + b) / 2) + part(b, (a + b) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def quality_verdicts(
    docs: DataFrame,
    vetted: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    max_distance: float = MAX_DISTANCE,
    min_words_to_compare: int = MIN_WORDS_TO_COMPARE,
) -> DataFrame:
    """One row per document with its counts, distances and ``kept``.

    A document fails the base rules below 50 words or with over half of its words
    in repeated 3-word windows. Otherwise its histograms of character classes and
    of common words are compared with the reference of its language, or with the
    nearest reference if its language has none; it is dropped if the mean of both
    distances is over ``max_distance``. Documents under ``min_words_to_compare`` words are not compared.

    References are means over the documents whose ids ``vetted`` lists (all documents,
    if it is not given) and that pass the base rules. With vetted documents, junk can't
    become the standard, however much of it there is. Null texts
    count as empty and fail the base rules. Without any reference, nothing is
    compared. Other columns of ``docs`` are ignored.
    """
    counts = _document_counts(docs, id_col, text_col, lang_col)
    repeated = F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT
    shares = stored(_shares(counts.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeated)), "quality")
    standard = shares
    if vetted is not None:
        standard = shares.join(vetted.select(F.col(id_col).alias("id")), "id", "left_semi")
    # One row with at most MAX_REFERENCES entries.
    references = language_references(standard).agg(
        F.collect_list(F.struct("lang", "characters", "vocabulary")).alias("references")
    )
    own = F.filter("references", lambda r: r.lang == F.col("lang"))
    judged = shares.join(F.broadcast(references)).withColumn(
        "references", F.when(F.size(own) > 0, own).otherwise(F.col("references"))
    )
    nearest = lambda name: F.array_min(F.transform("references", lambda r: jensen_shannon(F.col(name), r[name])))
    judged = judged.withColumns({"character_distance": nearest("characters"), "word_distance": nearest("vocabulary")})
    far = (F.col("character_distance") + F.col("word_distance")) / 2 > max_distance
    far = F.coalesce(far, F.lit(False)) & (F.col("n_words") >= min_words_to_compare)
    return judged.select(
        F.col("id").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~far).alias("kept"),
        "character_distance",
        "word_distance",
    )
