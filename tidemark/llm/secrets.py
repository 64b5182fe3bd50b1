"""Credentials in texts, with a random forest that removes false findings.

Candidates are long words with digits, and whatever follows a credential's name.  The forest judges
them by their length, by how their characters change between letters, digits and signs, by how much
of them is made of words of the corpus, by the path they were found under, by the words before them
and by whether they are assigned to a name.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import hash_share, let, whole_text

_NUMBERS = ["length", "digits", "upper", "lower", "signs", "changes", "hex_only", "distinct", "dictionary", "assigned"]
_NAME = r"(?:passw(?:or)?d|passphrase|pwd|secret|token|key)s?"
_AFTER_NAME = _NAME + r"[\"'\])]*\s*[=:>]*$"


def candidates(docs: DataFrame, path: str = "source", min_length: int = 12) -> DataFrame:
    """``doc_id, path, place, candidate, before``: words of ``min_length`` or more characters with a
    digit, and words of any kind that follow a credential's name; ``place`` is the word's number from
    0.  ``before`` holds the words before it, with the sign that assigns it, if any."""
    is_long = lambda w: (F.length(w) >= min_length) & w.rlike("[0-9]")
    before = lambda w, i: F.lower(F.concat_ws(" ", F.get(w, i - 2), F.get(w, i - 1)))
    wanted = lambda w, x, i: is_long(x) | x.rlike(f"(?i){_NAME}[\"']?[=:]+.") | before(w, i).rlike(_AFTER_NAME)
    near = lambda w: F.filter(F.transform(w, lambda x, i: F.when(wanted(w, x, i), F.struct(
        i.alias("place"), x.alias("word"), before(w, i).alias("before")))), lambda x: x.isNotNull())
    found = docs.select("doc_id", F.coalesce(F.col(path), F.lit("")).alias("path"), F.explode(let(F.split(whole_text(F.col("text")), r"\s+"), near)).alias("c"))
    name = rf"(?:[A-Za-z_]+|(?i:[\w.\-]*{_NAME}))[\"']?[=:]"
    named = F.regexp_extract("c.word", rf"^[\"'(<{{]*({name})(?=.)", 1)
    value = F.regexp_replace(F.regexp_replace("c.word", rf"^[\"'(<{{]*(?:{name}(?=.))?[\"'(<]*", ""), r"[\"')>.,;:!?]+$", "")
    return (found.select("doc_id", "path", "c.place", value.alias("candidate"), F.trim(F.concat_ws(" ", "c.before", F.lower(named))).alias("before"))
            .filter(is_long(F.col("candidate")) | F.col("before").rlike(_AFTER_NAME) & ~F.col("candidate").rlike(r"^[=:>\-]*$")))


def _share(column: str, kind: str) -> Column:
    return F.length(F.regexp_replace(column, f"[^{kind}]", "")) / F.length(column)


def with_features(found: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the forest's numbers.  ``dictionary`` (``word``) holds words of four letters or more."""
    runs = found.select("candidate").distinct().select("candidate", F.explode(F.regexp_extract_all(F.lower("candidate"), F.lit("[a-z]{4,}"), F.lit(0))).alias("word"))
    covered = runs.join(dictionary, "word", "left_semi").groupBy("candidate").agg(F.sum(F.length("word")).alias("covered"))
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace("candidate", "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    return (found.join(covered, "candidate", "left").withColumn("length", F.length("candidate").cast("double"))
            .withColumn("digits", _share("candidate", "0-9")).withColumn("upper", _share("candidate", "A-Z")).withColumn("lower", _share("candidate", "a-z"))
            .withColumn("signs", 1 - _share("candidate", "A-Za-z0-9")).withColumn("changes", (F.length(shape) - 1) / F.length("candidate"))
            .withColumn("hex_only", F.col("candidate").rlike("^[0-9a-f]+$").cast("double"))
            .withColumn("distinct", F.size(F.array_distinct(F.split("candidate", ""))) / F.length("candidate"))
            .withColumn("dictionary", F.coalesce("covered", F.lit(0)) / F.length("candidate"))
            .withColumn("assigned", F.col("before").rlike("[=:]>?$").cast("double"))
            .withColumn("word_before", F.regexp_extract("before", r"([^\s=:\"'>]*)[\s=:\"'>]*$", 1)).drop("covered"))


def corpus_words(docs: DataFrame, found: DataFrame, min_count: int = 5) -> DataFrame:
    """``word``: letter runs of the candidates that also stand alone in the texts, ``min_count`` times or more."""
    runs = found.select(F.explode(F.regexp_extract_all(F.lower("candidate"), F.lit("[a-z]{4,}"), F.lit(0))).alias("word")).distinct()
    words = docs.select(F.explode(F.filter(F.split(F.lower(whole_text(F.col("text"))), r"[^a-z0-9]+"), lambda w: F.length(w) >= 4)).alias("word"))
    frequent = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)  # counted before the join, so that no word is a hot key
    return frequent.join(runs, "word", "left_semi").select("word")


def label_by_format(found: DataFrame) -> DataFrame:
    """Label findings whose format settles the matter: 1 for keys with a provider's fixed prefix and for
    values that are assigned to a credential's name, 0 for mail addresses, links, dates, host numbers,
    plain numbers, variables and calls, and for plain words that merely follow such a name.  The others
    stay unlabelled (null)."""
    word, before = F.col("candidate"), F.col("before")
    assigned = before.rlike(r"(passw(or)?d|passphrase|pwd|secret|token|(api|access|private|secret)[_\-]?key)[\"'\])]*\s*[=:]>?$")
    harmless = (word.rlike(r"@|^https?:|://") | word.rlike(r"^[0-9.,:/+\-]+$") & ~assigned | word.rlike(r"^[${]|\(|(?i)^(none|null|true|false|str|string)$")
                | ~before.rlike("[=:]>?$") & word.rlike(r"^\p{L}?[\p{Ll}'’\-]*$"))
    secret = word.rlike(r"^(AKIA|ASIA)[A-Z2-7]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^xox[abpr]-") | assigned
    return found.withColumn("label", F.when(harmless, 0.0).when(secret, 1.0))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, path: str = "source", max_labelled: int = 20_000, threshold: float = 0.5) -> DataFrame:
    """``doc_id, place, candidate_sha256, kind_before, path, score`` of every finding that the forest keeps.

    ``labelled`` holds reviewed findings (``candidate, path, before, label``); without it, those of
    :func:`label_by_format` are used.  About ``max_labelled`` are learnt from, chosen by a hash.  If they are
    all of one kind there is nothing to learn, and every candidate is kept with score null.  Secrets
    are returned as digests, so that the result can be shared.
    """
    found = candidates(docs, path).checkpoint()  # three steps below read them
    dictionary = corpus_words(docs, found).checkpoint()
    ready = with_features(found, dictionary).checkpoint()
    known = label_by_format(ready) if labelled is None else with_features(labelled, dictionary)
    known = known.filter("label is not null")
    known = known.filter(hash_share(max_labelled / max(known.count(), 1), *known.columns)).checkpoint()
    result = lambda rows, score: rows.select("doc_id", "place", F.sha2("candidate", 256).alias("candidate_sha256"), F.col("word_before").alias("kind_before"), "path", score.alias("score"))
    if known.select("label").distinct().count() < 2:
        return result(ready, F.lit(None).cast("double"))
    forest = Pipeline(stages=[FeatureHasher(inputCols=["path", "word_before"], outputCol="context", numFeatures=64),
                              VectorAssembler(inputCols=[*_NUMBERS, "context"], outputCol="features"),
                              RandomForestClassifier(numTrees=40, maxDepth=8, seed=11)]).fit(known)
    scored = forest.transform(ready).withColumn("score", vector_to_array("probability")[1])
    return result(scored.filter(F.col("score") >= threshold), F.col("score"))
