"""Quality rules: fixed rules, then robust multivariate outliers per language and source.

Each group's centre and spread come from its minimum covariance determinant: the three quarters of its texts
that lie closest together, found by repeated concentration.  Texts far from the centre by Mahalanobis distance
are rejected.  Texts of small groups are judged by their language, and by the whole corpus if that is small too.  All of it is DataFrame expressions; a group is only ever summed, so its size does not matter.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.llm.corpus import SPACES, read_documents, sent_if_small
from plancast.session import materialize

WINDOW_WORDS = 5
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20
CORE_SHARE, STEPS = 0.75, 5
#: Makes the covariance of a normal sample's core of three quarters consistent, for four dimensions.
CORE_FACTOR = 1.486
#: Squared distance that one in a million normal texts exceeds, for four dimensions.
MAX_DISTANCE = 33.4
#: Transformed statistics, each with the distance from the centre that rejects a text by itself where the group hardly
#: scatters: words 2.4 times as long, three signs for four words (tables have up to two), half of the lines repeated, 18 %
#: of the words repeated (the fixed rules leave up to 20 %).  Less can come from a single line or phrase of a short text.
REACH = {"word_length": math.log(2.4), "symbols": math.log1p(0.75), "dup_lines": math.sqrt(0.5), "repeats": math.sqrt(0.18)}
#: The least standard deviation that counts for each of them.
FEATURES = {name: reach / math.sqrt(MAX_DISTANCE) for name, reach in REACH.items()}
#: Texts that an estimate needs; in a smaller corpus only the fixed rules hold.
MIN_GROUP = 20


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside word windows that occur at least twice in the text."""
    size = WINDOW_WORDS
    following = lambda own: F.transform(own, lambda w, i: F.xxhash64(w, *(F.get(own, i + k) for k in range(1, size))))
    windows = _let(words, lambda own: F.slice(following(own), 1, F.greatest(F.size(own) - size + 1, F.lit(0))))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = lambda z: F.filter(z, lambda x, i: F.coalesce(x.h == F.get(z, i - 1).h, F.lit(False)) | F.coalesce(x.h == F.get(z, i + 1).h, F.lit(False)))
        places = F.sort_array(F.transform(_let(placed, twice), lambda x: x.i))
        steps = lambda p: F.transform(p, lambda x, i: F.least(F.lit(size), F.coalesce(F.get(p, i + 1) - x, F.lit(size))))
        return F.aggregate(_let(places, steps), F.lit(0), lambda a, x: a + x)

    return _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts per document, beside its ``doc_id`` and its group of ``lang`` and ``source``.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a
    word that equal an earlier line) and ``n_repeat_words`` (words in five-word windows found twice or more).
    A null text has no words.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    blank = "".join(chr(c) for c in (32, *range(9, 14)))
    without = lambda chars: F.length(F.translate(text, chars, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, blank, "")) > 0)
    repeated = _let(F.transform(lines, lambda line: F.xxhash64(line)), lambda h: F.size(h) - F.size(F.array_distinct(h)))
    words = F.array_remove(F.split(text, SPACES), "")
    both = _let(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("r")))
    group = [F.col(c).cast("string").alias(c) if c in docs.columns else F.lit(None).cast("string").alias(c) for c in ("lang", "source")]
    counted = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.struct(*group).alias("group"), both.alias("both"), without(blank).alias("word_chars"), (F.length(text) - without("#*$%&|<>")).alias("n_symbols"), repeated.alias("n_dup_lines"), F.size(lines).alias("n_lines"))
    longs = {c: F.col(c).cast("long") for c in ("word_chars", "n_symbols", "n_dup_lines", "n_lines")}
    return counted.withColumns({"n_words": F.col("both.n").cast("long"), "n_repeat_words": F.col("both.r").cast("long"), **longs}).drop("both")


def _features(stats: DataFrame) -> DataFrame:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return stats.withColumns({
        "word_length": F.log1p(F.col("word_chars") / words),
        "symbols": F.log1p(F.col("n_symbols") / words),
        # One repeated line is chance, however few lines the text has.
        "dup_lines": F.sqrt(F.greatest(F.col("n_dup_lines") - 1, F.lit(0)) / lines),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
    })


def _distance(rows: DataFrame, spread: DataFrame) -> DataFrame:
    """Adds the squared Mahalanobis distance ``d2``, by forward substitution in the triangular factor of the covariance."""
    out, names = rows.join(spread, "group", "left"), list(FEATURES)
    for i, name in enumerate(names):
        known = sum((F.col(f"l{i}{k}") * F.col(f"y{k}") for k in range(i)), F.lit(0.0))
        out = out.withColumn(f"y{i}", (F.col(name) - F.col(f"m{i}") - known) / F.col(f"l{i}{i}"))
    return out.withColumn("d2", sum(F.col(f"y{i}") ** 2 for i in range(len(names)))).select(*rows.columns, "d2")


def _spread(core: DataFrame) -> DataFrame:
    """Per group the means ``m`` and the triangular factor ``l`` of the covariance, floored by the features' least spread."""
    names, floors = list(FEATURES), list(FEATURES.values())
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    moments = [F.covar_pop(names[i], names[j]).alias(f"c{i}{j}") for i, j in pairs]
    out = core.groupBy("group").agg(*(F.avg(n).alias(f"m{i}") for i, n in enumerate(names)), *moments)
    for i, j in pairs:
        rest = F.col(f"c{i}{j}") * CORE_FACTOR - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
        # Rounding must not take the pivot below the floor that is added to the diagonal.
        pivot = F.sqrt(F.greatest(rest, F.lit(0.0)) + floors[i] ** 2)
        out = out.withColumn(f"l{i}{j}", pivot if i == j else rest / F.col(f"l{j}{j}"))
    return out.select("group", *(f"m{i}" for i in range(len(names))), *(f"l{i}{j}" for i, j in pairs))


def _circles(rows: DataFrame, min_group: int) -> DataFrame:
    """Per ``group``, the circle whose estimate ``judges`` its texts, and the circles that they ``teach``.

    A circle is the group itself, its language or the whole corpus: the smallest with ``min_group`` texts judges.
    """
    lang, source, none = F.col("group.lang"), F.col("group.source"), F.lit(None).cast("string")
    circle = lambda level, *names: F.struct(F.lit(level).alias("level"), *(c.alias(n) for c, n in zip(names, ("lang", "source"))))
    own, language, corpus = circle(0, lang, source), circle(1, lang, none), circle(2, none, none)
    sizes = materialize(rows.groupBy("group").agg(F.count("*").alias("n"))).withColumn("language", language)
    languages = materialize(sizes.groupBy("language").agg(F.sum("n").alias("n_language"), F.min("n").alias("least")))
    texts, least = (x or 0 for x in languages.agg(F.sum("n_language"), F.min("n_language")).first())
    large, large_language, large_corpus = F.col("n") >= min_group, F.col("n_language") >= min_group, F.lit(texts >= min_group)
    judges = F.when(large, own).when(large_language, language).when(large_corpus, corpus)
    taught = [F.when(large, own), F.when(large_language & (F.col("least") < min_group), language), F.when(large_corpus & F.lit(least < min_group), corpus)]
    return sizes.join(sent_if_small(languages), "language").select("group", judges.alias("judges"), F.array_compact(F.array(*taught)).alias("teach"))


def outlier_distances(texts: DataFrame, steps: int = STEPS, min_group: int = MIN_GROUP) -> DataFrame:
    """Adds ``d2``, the squared robust distance from the centre of the row's ``group``, or of its language or the corpus.

    The smallest of these with ``min_group`` texts counts; ``d2`` is null if none has as many.
    """
    names = list(FEATURES)
    placed = texts.join(sent_if_small(materialize(_circles(texts, min_group))), "group").drop("group")
    rows = materialize(placed.select(F.explode("teach").alias("group"), *names))
    middle = rows.groupBy("group").agg(F.count("*").alias("n"), *(F.percentile_approx(n, 0.5, 1000).alias(f"m{i}") for i, n in enumerate(names)))
    # The first core lies around the medians; each later one around the means of the core before it.
    start = [F.lit(1.0 if i == j else 0.0).alias(f"l{i}{j}") for i in range(len(names)) for j in range(i + 1)]
    spread = sent_if_small(materialize(middle.where(F.col("n") >= min_group).select("group", *(f"m{i}" for i in range(len(names))), *start)))
    for _ in range(steps):
        near = _distance(rows, spread).where("d2 IS NOT NULL")
        edge = sent_if_small(materialize(near.groupBy("group").agg(F.percentile_approx("d2", CORE_SHARE, 1000).alias("edge"))))
        spread = sent_if_small(materialize(_spread(near.join(edge, "group").where("d2 <= edge"))))
    return _distance(placed.withColumnRenamed("judges", "group").drop("teach"), spread)


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics of every document, whether it fails the fixed rules, and whether it is kept.

    ``base_failed``: fewer than ten words, or more than a fifth of them repeated.  ``kept``: passes these and is no
    outlier (``distance``) among the texts of its ``lang`` and ``source``, where null is a value like any other; if
    these are few, among those of its ``lang`` or of all.
    Repeated rows are judged each; missing group columns count as null; other columns are ignored.
    """
    stats = materialize(_features(text_statistics(docs, id_col, text_col)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    kept = ~failed & (F.coalesce("d2", F.lit(0.0)) <= MAX_DISTANCE)
    return outlier_distances(stats).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), kept.alias("kept"), F.sqrt("d2").alias("distance"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict on every document of the corpus."""
    return judge_quality(read_documents(spark, root))
