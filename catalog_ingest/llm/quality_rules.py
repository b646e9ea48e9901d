"""Text quality rules whose cutoffs are proven on labelled documents.

Fixed rules come first. Each further rule rejects documents whose score lies at
or above a cutoff, chosen per stratum (a language, say). A cutoff is used only
if an exact binomial test on labelled good documents shows that it rejects less
than the allowed share of them. The error is divided among the strata and rules,
so all chosen cutoffs hold at once. Small strata share cutoffs proven on all
strata together.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_ingest.llm.staging import staged

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
BLANK = " \t\n\x0b\x0c\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LEVELS = 100  # cutoffs tried per rule

# Scores from 0 (fine) to 1, by rule.
SCORES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_dup_lines + 10, 1)",
    "long_words": "least(word_chars / greatest(n_words, 1) / 50, 1)",
}


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """The values of COUNTS for a whole text."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if line.strip(BLANK)]
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated, covered = 0, 0  # covered: end of the last repeated window
    if len(often) < len(windows):
        for i, window in enumerate(windows):
            if often[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated)


def count_text(text_col: str) -> Column:
    """The COUNTS of a text column, as a struct."""
    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counts(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([text_counts(text) for text in batch], columns=COUNTS)

    return counts(text_col)


def chance_of_at_most(k: int, n: int, p: float) -> float:
    """Exact probability of ``k`` or fewer successes in ``n`` trials."""
    if k >= n:
        return 1.0
    if k > n * p:  # the far side of the distribution has the smaller terms
        return 1.0 - chance_of_at_most(n - k - 1, n, 1 - p)
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                    + k * math.log(p) + (n - k) * math.log1p(-p))
    total = term
    while k > 0 and term > total * 1e-17:
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
        total += term
    return min(total, 1.0)


def _losses(counts: DataFrame, *group: str) -> DataFrame:
    """``counts`` with ``lost``, the good documents at or above each level, and ``all_good``."""
    # At most LEVELS + 1 rows in each window.
    whole = Window.partitionBy(*group, "rule")
    return counts.withColumns({"lost": F.sum("good").over(whole.orderBy(F.desc("level"))),
                               "all_good": F.sum("good").over(whole)})


def proven_cutoffs(scored: DataFrame, false_rejection: float, error: float) -> DataFrame:
    """``_stratum, rule, cutoff``: the lowest level that the tests allow and that rejects bad documents.

    ``scored`` has ``_stratum, good`` and one level from 0 to LEVELS per rule.
    Each rule gets an equal part of ``false_rejection``. Levels are tested from
    strict to loose up to the first failure, so each such sequence counts as one
    test. A stratum with too few good documents to prove anything takes the
    cutoff proven on all strata together, raised until its own good documents
    lose no more than the allowed share.
    """
    share = false_rejection / len(SCORES)
    levels = scored.select("_stratum", "good", F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("level")) for rule in SCORES])).alias("_r"))
    counts = staged(levels.groupBy("_stratum", "_r.rule", "_r.level").agg(
        F.sum(F.col("good").cast("long")).alias("good"), F.sum((~F.col("good")).cast("long")).alias("bad")),
        "quality-cutoffs")
    sequences = (counts.select("_stratum").distinct().count() + 1) * len(SCORES)  # one more for all strata together
    allowed = error / sequences

    @F.pandas_udf("boolean")
    def safe(lost: pd.Series, good: pd.Series) -> pd.Series:
        return pd.Series([chance_of_at_most(int(k), int(n), share) <= allowed for k, n in zip(lost, good)], dtype=bool)

    # Losses only grow towards looser levels, so no level after a failure is safe.
    proven = (F.col("bad") > 0) & safe("lost", "all_good")
    by_stratum = _losses(counts, "_stratum")
    own = by_stratum.where(proven).groupBy("_stratum", "rule").agg(F.min("level").alias("cutoff"))
    together = (_losses(counts.groupBy("rule", "level").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")))
                .where(proven).groupBy("rule").agg(F.min("level").alias("_shared")))
    small = (F.col("all_good") > 0) & (F.pow(F.lit(1 - share), F.col("all_good")) > allowed)
    too_loose = F.max(F.when(F.col("lost") > share * F.col("all_good"), F.col("level")))
    lent = (by_stratum.where(small).groupBy("_stratum", "rule").agg(too_loose.alias("_too_loose")).join(together, "rule")
            .select("_stratum", "rule", F.greatest("_shared", F.col("_too_loose") + 1).alias("cutoff")))
    return own.unionByName(lent)


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  stratum_col: str = "lang", label_col: str = "quality", false_rejection: float = 0.01,
                  error: float = 0.05) -> DataFrame:
    """``id_col``, the counts of the whole text, ``base_failed`` and ``kept`` for every row of ``docs``.

    With probability ``1 - error`` the proven rules reject at most
    ``false_rejection`` of the good documents of every stratum that has enough
    labelled ones for a proof. For smaller strata that limit is proven for all
    strata together, and their own labelled good documents must agree with it; a
    stratum without any gets no further rules. Null texts count as
    empty and fail; null strata are a stratum of their own; labels that are null
    or contradict each other are left out.
    """
    counted = staged(docs.select(F.col(id_col).alias("_id"), F.col(stratum_col).cast("string").alias("_stratum"),
                                 count_text(text_col).alias("_c")).select("_id", "_stratum", "_c.*")
                     .withColumn("base_failed", (F.col("n_words") < 50) |
                                 (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))), "quality-counts")
    scored = counted.withColumns({rule: F.floor(F.expr(score) * LEVELS).cast("int") for rule, score in SCORES.items()})
    known = (labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("_id"))
             .agg(F.min(label_col).alias("_a"), F.max(label_col).alias("_b")).where("_a = _b")
             .select("_id", (F.col("_a") > 0).alias("good")))
    cutoffs = proven_cutoffs(scored.where("not base_failed").join(known, "_id"), false_rejection, error)
    wide = cutoffs.groupBy(F.col("_stratum").alias("_s")).agg(*[
        F.min(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"_{rule}") for rule in SCORES])
    rejected = F.lit(False)
    for rule in SCORES:
        rejected = rejected | F.coalesce(F.col(rule) >= F.col(f"_{rule}"), F.lit(False))
    return (scored.join(wide, F.col("_stratum").eqNullSafe(F.col("_s")), "left")
            .select(F.col("_id").alias(id_col), *COUNTS, "base_failed", (~F.col("base_failed") & ~rejected).alias("kept")))
