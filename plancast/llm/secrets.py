"""Secrets in texts: candidate strings, and a random forest that removes the false positives.

Candidates are long runs of characters that keys are made of, and whatever is assigned to a key word.  The forest judges them by length, changes
between kinds of characters, the share that dictionary words cover, the path of the text and the words
around.  Everything runs as DataFrame expressions and Spark ML inside the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.llm.corpus import read_documents, sent_if_small
from plancast.session import materialize

NAMES = "password|passwd|pwd|passphrase|secret|token|key|apikey|api_key|access_key|credential|credentials|auth|bearer"
#: A value assigned to a key word: all between quotes, or up to the next space without closing signs.
NAMED = (
    r"(?<=[=:]\s{0,2}[\"']?)(?<=(?i:" + NAMES + r")[\"']?\s{0,2}[=:]{1,2}\s{0,2}[\"']?)"
    r"(?:(?<=\")[^\"\n]+(?=\")|(?<=')[^'\n]+(?=')|(?<![\"'])[^\s\"'=:](?:[^\s\"']*[^\s\"'.,;:)\]}])?)"
)
#: Twelve or more key characters with a digit among them.
RUN = r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_.-]*[0-9])[A-Za-z0-9+/_.-]{11,}[A-Za-z0-9+/_]"
CANDIDATE = f"{NAMED}|{RUN}"
#: Characters on either side of a candidate in which its neighbours are looked for.
AROUND = 60
KEY_WORDS = f"(^|_)({NAMES})$"
#: Code that reads a value from elsewhere, and values that are none.
REFERENCE = r"^[$]\{?[A-Za-z_]+\}?$|^<[^<>]+>$|^[A-Za-z_.]+[(\[]|^(?i:none|null|nil|true|false)$"
SAMPLE_PATHS = r"(?i)(^|[^a-z])(tests?|examples?|samples?|fixtures?|mocks?|docs?)([^a-z]|$)"
#: Published key formats with a fixed prefix.
ISSUED = r"^((AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[baprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})$"
#: Numbers, host names, names of files in folders, and texts that stand in for a key.
HARMLESS = r"^[0-9.+/_-]+$|^[A-Za-z0-9_.-]*(/[A-Za-z0-9_.-]+)+\.[a-z]{1,4}$|^[a-z0-9-]+(\.[a-z0-9-]+)*\.[a-z]{2,}$|(?i)example|changeme|placeholder|xxxx|0000000"
#: What follows the first half of an e-mail address.
ADDRESS = r"^@($|[A-Za-z0-9-]+\.)"
#: Labelled findings of each label that the forest learns from, at most.
SAMPLE_FINDINGS = 10_000
#: Texts that a word must occur in to count as a dictionary word.
DICTIONARY_TEXTS = 5
MIN_SCORE = 0.5
MARK = "[SECRET]"

FEATURES = ["length", "changes", "distinct_chars", "digits", "dictionary", "sample_path", "key_word_before", "assigned", "quoted", "word_after"]


def _keyed(docs: DataFrame, id_col: str, text_col: str, path_col: str | None) -> DataFrame:
    path = F.col(path_col).cast("string") if path_col else F.lit(None).cast("string")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), path.alias("path"))


def _matches(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = "source") -> DataFrame:
    """Every candidate of every text: ``doc_id``, ``text_key``, ``nth`` in its text, ``value``, the text before and after it, ``path``."""
    rows = _keyed(docs, id_col, text_col, path_col).withColumn("found", _matches(F.col("text"))).where(F.size("found") > 0)
    rows = rows.withColumn("gaps", F.split("text", CANDIDATE))
    around = lambda value, i: F.struct(
        i.alias("nth"), value.alias("value"), F.right(F.get("gaps", i), F.lit(AROUND)).alias("before"), F.left(F.get("gaps", i + 1), F.lit(AROUND)).alias("after")
    )
    return rows.select("doc_id", F.xxhash64("text").alias("text_key"), "path", F.inline(F.transform("found", around)))


def dictionary_cover(found: DataFrame, docs: DataFrame, text_col: str = "text", least_texts: int = DICTIONARY_TEXTS) -> DataFrame:
    """Per candidate ``value``, the share of its characters in runs of letters that are words of the corpus."""
    letters = lambda text: F.regexp_extract_all(F.lower(text), F.lit("[a-z]{3,}"), F.lit(0))
    runs = found.select("value").distinct().select("value", F.explode(letters(F.col("value"))).alias("word"))
    words = docs.select(F.explode(F.array_distinct(letters(F.col(text_col).cast("string")))).alias("word"))
    # A candidate's own runs occur in its text; copies of one text are not evidence of a word.
    words = words.groupBy("word").count().where(F.col("count") >= least_texts).select("word")
    covered = runs.join(words, "word").groupBy("value").agg(F.sum(F.length("word")).alias("n"))
    return covered.select("value", (F.col("n") / F.length("value")).alias("dictionary"))


def with_features(found: DataFrame, cover: DataFrame) -> DataFrame:
    """Adds what the forest looks at."""
    value, flag = F.col("value"), lambda c: F.coalesce(c, F.lit(False)).cast("double")
    kinds = value
    for pattern, sign in (("[a-z]+", "\u0001"), ("[A-Z]+", "\u0002"), ("[0-9]+", "\u0003")):
        kinds = F.regexp_replace(kinds, pattern, sign)
    before = F.lower(F.regexp_extract("before", r"([A-Za-z_]+)[^A-Za-z]{0,9}$", 1))
    return found.join(cover, "value", "left").withColumns({
        "dictionary": F.coalesce("dictionary", F.lit(0.0)),
        "length": F.length(value).cast("double"),
        "changes": (F.length(kinds) - 1) / F.length(value),
        "distinct_chars": F.size(F.array_distinct(F.split(value, ""))) / F.length(value),
        "digits": F.length(F.regexp_replace(value, "[^0-9]+", "")) / F.length(value),
        "sample_path": flag(F.col("path").rlike(SAMPLE_PATHS)),
        "key_word_before": flag(before.rlike(KEY_WORDS)),
        "assigned": flag(F.col("before").rlike(r"[=:]\s*[\"']?$")),
        "quoted": flag(F.col("before").rlike(r"[\"']$") & F.col("after").rlike(r"^[\"']")),
        "word_after": flag(F.col("after").rlike(r"^\s+[A-Za-z]")),
    })


def known_labels(found: DataFrame) -> DataFrame:
    """Labels the findings that need no judgement: 1 for issued formats and named values, 0 for numbers, addresses, hosts and stand-ins.

    A named value that is a single common word without quotes, or a reference to another place, is labelled 0.

    The other findings get none and are left to the forest.  Use reviewed findings instead where there are any.
    """
    named = (F.col("key_word_before") == 1) & (F.col("assigned") == 1) & F.col("value").rlike("[A-Za-z]")
    plain = (F.col("dictionary") == 1) & (F.col("quoted") == 0)
    label = F.when(F.col("after").rlike(ADDRESS) | F.col("value").rlike(HARMLESS) | F.col("value").rlike(REFERENCE) | plain, 0.0).when(F.col("value").rlike(ISSUED) | named, 1.0)
    return found.withColumn("label", label).where("label IS NOT NULL")


def judge(found: DataFrame, labelled: DataFrame, sample_findings: int = SAMPLE_FINDINGS, by_rule: bool = False) -> DataFrame:
    """Adds ``score``, the forest's probability that a finding is a secret.

    Labels ``by_rule`` depend on the words around a finding.  Each such finding is then learnt from twice, with these
    words and without, so that the forest can judge keys that stand alone by their own form.

    The forest learns from up to ``sample_findings`` distinct findings of each label, chosen by hash.  With harmless
    ones only, these score 0 and all others 1; with secrets only or without any, nothing can be removed and the
    score is 1.  Keys in a published format always score 1, unless they stand in for a key.
    """
    issued = F.col("value").rlike(ISSUED) & ~F.col("value").rlike(HARMLESS)
    distinct = labelled.select("value", "label", *FEATURES).dropDuplicates(["value", "label"])
    drawn = lambda label: distinct.where(F.col("label") == label).orderBy(F.xxhash64("value"), "value").limit(sample_findings)
    sample = drawn(0).unionAll(drawn(1))
    if by_rule:
        sample = sample.withColumn("seen", F.explode(F.array(F.lit(1.0), F.lit(0.0))))
        sample = sample.withColumns({c: F.col(c) * F.col("seen") for c in ("key_word_before", "assigned", "quoted")}).drop("seen")
    sample = materialize(sample)
    labels = [r.label for r in sample.select("label").distinct().collect()]
    if labels == [0]:
        harmless = labelled.select("value", F.lit(0.0).alias("score")).distinct()
        return found.join(harmless, "value", "left").withColumn("score", F.when(issued, 1.0).otherwise(F.coalesce("score", F.lit(1.0))))
    if len(labels) < 2:
        return found.withColumn("score", F.lit(1.0))
    pack = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=11, featureSubsetStrategy="sqrt")
    model = forest.fit(pack.transform(sample))
    judged = model.transform(pack.transform(found))
    return judged.withColumn("score", F.when(issued, 1.0).otherwise(vector_to_array("probability")[1])).drop("features", "rawPrediction", "probability", "prediction")


def find_secrets(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str | None = "source",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """The findings that the forest takes for secrets.

    ``labelled`` holds reviewed findings with the columns of ``with_features`` and a ``label`` of 0 or 1; without
    it, the findings that ``known_labels`` can decide are used.  Returns ``doc_id``, ``text_key`` (hash of the
    text), ``nth`` (place among the candidates of the text), ``value`` and ``score``.  Null and empty texts have
    no findings; repeated rows are reported each; other columns are ignored.
    """
    found = candidates(docs, id_col, text_col, path_col)
    full = materialize(with_features(found, dictionary_cover(found, docs, text_col)))
    judged = judge(full, labelled) if labelled is not None else judge(full, known_labels(full), by_rule=True)
    return judged.where(F.col("score") >= min_score).select("doc_id", "text_key", "nth", "value", "score")


def redact(docs: DataFrame, secrets: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every secret of ``find_secrets`` replaced by a mark; all else stays as it is."""
    own = materialize(secrets.groupBy("doc_id", "text_key").agg(F.collect_set("nth").alias("hidden_places")))
    own = own.select(F.col("doc_id").alias("hidden_id"), F.col("text_key").alias("hidden_key"), "hidden_places")
    text, places = docs[text_col], own["hidden_places"]
    same = (docs[id_col] == F.col("hidden_id")) & (F.xxhash64(docs[text_col]) == F.col("hidden_key"))
    joined = docs.join(sent_if_small(own), same, "left")
    found = _matches(text)
    marked = F.transform(found, lambda value, i: F.when(F.array_contains(places, i), F.lit(MARK)).otherwise(value))
    whole = F.zip_with(F.split(text, CANDIDATE), marked, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
    clean = F.when(places.isNotNull(), F.array_join(whole, "")).otherwise(text)
    return joined.select([clean.alias(c) if c == text_col else docs[c] for c in docs.columns])


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in the corpus's documents, shown by a digest and their first characters only."""
    found = find_secrets(read_documents(spark, root))
    return found.select("doc_id", "nth", F.left("value", F.lit(4)).alias("begins"), F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "score")
