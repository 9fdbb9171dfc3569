"""Quality rules as weak supervision: rules vote or abstain, and a label model weighs them.

Every rule looks at counts taken from the whole text and votes good, bad or not at
all. Expectation-maximisation over the table of vote patterns estimates how accurate
each rule is when it votes, and a document is kept when the posterior probability
that it is good reaches a threshold. The counts are column
expressions; the pattern table has at most 3 ** (number of rules) rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmatch.llm.tables import staged, table

_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_shouts", "n_function_words")

#: Languages whose function words are known.
LANGUAGES = ("en", "de", "fr", "es")
#: Frequent function words of these languages; running prose is full of them.
FUNCTION_WORDS = (
    "the of and to in a is that it was for on with he be by as are this from",
    "der die das und ist in den von zu mit auf für im nicht ein eine als auch es dem",
    "le la les de des et un une est que qui dans pour pas sur au par avec du en",
    "el la los las de que y en un una por con no se para es al lo como del",
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice."""

    def covered(places: Column) -> Column:
        return F.aggregate(
            places,
            F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda done, at: F.struct(
                (done["n"] + F.least(F.lit(3), at - done["last"])).alias("n"), at.alias("last")
            ),
        )["n"]

    def seen_twice(hashes: Column) -> Column:
        """Hashes that occur more than once."""
        return _let(
            F.sort_array(hashes), lambda x: F.array_distinct(F.filter(x, lambda h, i: h == F.get(x, i + 1)))
        )

    def look_up(hashes: Column, twice: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(hashes) - 1)
        return F.filter(places, lambda i: F.array_contains(twice, F.get(hashes, i)))

    def sort_places(hashes: Column) -> Column:
        """The same places as :func:`look_up`, without comparing each hash with every repeated one."""

        def repeated(x: Column) -> Column:
            same = lambda h, i: F.coalesce(h["h"] == F.get(x, i)["h"], F.lit(False))
            return F.transform(F.filter(x, lambda h, i: same(h, i + 1) | same(h, i - 1)), lambda h: h["at"])

        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        return F.sort_array(_let(F.sort_array(placed), repeated))

    def count(hashes: Column) -> Column:
        return _let(
            seen_twice(hashes),
            lambda twice: F.when(F.size(twice) == 0, 0)
            .when(F.size(twice) <= 32, covered(look_up(hashes, twice)))
            .otherwise(covered(sort_places(hashes))),
        )

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    return F.when(F.size(words) >= 3, _let(windows, count)).otherwise(0)


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the :data:`COUNTS` of the whole text to each row (a null text counts as empty).

    Words are runs of characters other than ASCII white space; lines end at ``\\n``
    and count as repeated when an earlier line with a word is equal.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(t, r"[ \t-\r]+"), lambda w: w != "")
    lines = F.filter(F.split(t, "\n"), lambda line: F.translate(line, _SPACE, "") != "")
    common = sorted({w for line in FUNCTION_WORDS for w in line.split()})
    counted = _let(
        words,
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            _repeat_words(w).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: x.isin(common))).alias("n_function_words"),
        ),
    )
    rest = F.col("_rest")  # without a-z, so that counting other characters is cheap
    occurring = lambda characters: F.length(rest) - F.length(F.translate(rest, characters, ""))
    counts = {
        "word_chars": F.length(t) - occurring(_SPACE),
        "n_symbols": occurring(_SYMBOLS),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_capitals": occurring(_CAPITALS),
        "n_shouts": occurring("!"),
    }
    kept = [c for c in docs.columns if c not in (*COUNTS, "_rest")]
    return docs.withColumn("_rest", F.regexp_replace(t, "[a-z]+", "")).select(*kept, counted.alias("_counted"), *[c.alias(n) for n, c in counts.items()]).select(
        *kept,
        *[
            (F.col(f"_counted.{c}") if c not in counts else F.col(c)).cast("long").alias(c)
            for c in COUNTS
        ],
    )


def _bad(when: str) -> Column:
    """-1 (bad) where the condition holds, else 0: the rule abstains."""
    return F.when(F.expr(when), -1).otherwise(0)


def default_rules(language: Column | None = None) -> dict[str, Column]:
    """One vote per rule, from the counts of a text with at least one word.

    Missing function words count against a text only if ``language``, its language
    code, is one of :data:`LANGUAGES`: prose in any other language has none of them.
    """
    prose = F.when(F.expr("n_function_words >= 0.1 * n_words"), 1)
    if language is not None:
        known = F.lower(F.regexp_extract(language, "^[A-Za-z]+", 0)).isin(*LANGUAGES)
        prose = prose.when(F.expr("n_function_words < 0.05 * n_words") & known, -1)
    return {
        "function_words": prose.otherwise(0),
        "symbols": _bad("n_symbols > 0.1 * n_words"),
        "repeated_words": _bad("n_repeat_words > 0.3 * n_words"),
        "repeated_lines": _bad("n_dup_lines >= 3 and 20 * n_dup_lines > n_words"),
        "capitals": _bad("n_capitals > 0.3 * word_chars"),
        "shouting": _bad("n_shouts > 0.1 * n_words"),
        "word_length": _bad("word_chars > 15 * n_words or word_chars < 2 * n_words"),
    }


def fit_votes(patterns: Sequence[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[float]]:
    """Expectation-maximisation over (votes, number of documents) patterns.

    Returns the share of good documents and each rule's accuracy: how often its
    vote is right when it votes. An accuracy starts at 0.9, holds a few
    pseudo-votes, and stays between 0.6 and 0.99: a rule is taken to be better
    than a coin, which also settles which of the two classes is the good one.
    """
    prior, accuracy = 0.8, [0.9] * (len(patterns[0][0]) if patterns else 0)
    for _ in range(rounds if patterns else 0):
        judged = [(votes, n, posterior(votes, prior, accuracy)) for votes, n in patterns]
        prior = (4 + sum(n * good for _, n, good in judged)) / (5 + sum(n for _, n, _ in judged))
        for rule in range(len(accuracy)):
            voted = [(n, good if votes[rule] > 0 else 1 - good) for votes, n, good in judged if votes[rule]]
            right = (9 + sum(n * share for n, share in voted)) / (10 + sum(n for n, _ in voted))
            accuracy[rule] = min(0.99, max(0.6, right))
    return prior, accuracy


def _log_odds(p: float) -> float:
    return math.log(p / (1 - p))


def posterior(votes: Sequence[int], prior: float, accuracy: Sequence[float]) -> float:
    """Probability that a document with these votes is good."""
    return 1 / (1 + math.exp(-_log_odds(prior) - sum(v * _log_odds(a) for v, a in zip(votes, accuracy))))


def judge_quality(docs: DataFrame, text: str = "text", threshold: float = 0.5, rules: dict[str, Column] | None = None) -> DataFrame:
    """Add the counts, ``base_failed``, ``quality`` (posterior) and ``kept`` to each row.

    A text under 50 words, or with more than half of its words in repeated
    three-word windows, fails outright, so null and empty texts do; the label
    model judges the rest. Repeated rows are judged alike; other columns stay
    (those named like a result are replaced); an empty table gives an empty one.
    """
    rules = rules or default_rules()
    results = ("base_failed", "quality", "kept")
    counted = text_counts(docs.drop(*results), text)
    counted = counted.withColumn(
        "base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    ).withColumn("_votes", F.array(*[v.cast("int") for v in rules.values()]))
    counted = staged(counted, "quality_rules")
    patterns = counted.where("n_words > 0").groupBy("_votes").count().collect()
    prior, accuracy = fit_votes([(tuple(r["_votes"]), r["count"]) for r in patterns])
    odds = F.lit(_log_odds(prior))
    for i, right in enumerate(accuracy):
        odds = odds + F.col("_votes")[i] * _log_odds(right)
    return (
        counted.withColumn("quality", F.when(F.col("n_words") > 0, 1 / (1 + F.exp(-odds))).otherwise(0.0))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
        .drop("_votes")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Keep or reject every document by the weighted quality rules."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    judged = judge_quality(docs, rules=default_rules(F.col("lang")))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "quality")
