"""Language of documents by Bayesian fusion of text, declared language, address suffix and host."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_ingest.llm.staging import staged

BUCKETS = 1 << 14
OTHER = "other"  # texts that are in none of the languages
# Languages that the last part of a host name speaks for.
SUFFIX_LANGUAGES = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "uk": "en", "us": "en", "au": "en"}


@dataclass(frozen=True)
class Trust:
    """How strongly each kind of evidence counts."""

    declared: float = 0.9  # probability that a declared language is right
    suffix: float = 0.8  # probability that an address suffix is right
    letters: int = 200  # a text's evidence grows up to this many letter groups
    host_weight: float = 20.0  # documents that the wider prior is worth in a host's own
    accept: float = 0.5  # least probability of an accepted language


def letter_groups(text: str | None) -> np.ndarray:
    """Hashed groups of three bytes, of letters and single spaces only."""
    kept = " ".join("".join(c if c.isalpha() else " " for c in text or "").lower().split())
    b = np.frombuffer(f" {kept} ".encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.empty(0, np.int64)
    return ((b[:-2] * 961 + b[1:-1] * 31 + b[2:]) * np.uint32(2654435761) >> np.uint32(18)).astype(np.int64)


def text_model(labelled: DataFrame, languages: Sequence[str], text_col: str, label_col: str,
               per_language: int) -> np.ndarray:
    """Log probability of each letter group (row) in each language and in "other" (columns).

    Fitted on about ``per_language`` documents a language, drawn by a hash of
    their text; letter groups are counted by Spark, so what comes to the driver
    has the size of the model whatever the corpus.
    """
    known = labelled.where(F.col(label_col).isin(*languages) & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(label_col).count().collect()}
    model = np.full((BUCKETS, len(languages) + 1), -np.log(BUCKETS))
    if not sizes:
        return model.astype(np.float32)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))])
    drawn = F.pmod(F.xxhash64(text_col), F.lit(1_000_003)) < share[F.col(label_col)] * 1_000_003

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, text in zip(batch["label"], batch["text"]):
                totals[label] = totals.get(label, 0) + np.bincount(letter_groups(text), minlength=BUCKETS)
        for label, n in totals.items():
            at = np.flatnonzero(n)
            yield pd.DataFrame({"label": label, "bucket": at, "n": n[at]})

    counts = (known.where(drawn).select(F.col(label_col).alias("label"), F.col(text_col).alias("text"))
              .mapInPandas(counted, "label string, bucket long, n long")
              .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas())
    for i, language in enumerate(languages):
        own = counts[counts["label"] == language]
        if len(own):
            n = np.full(BUCKETS, 0.1)
            n[own["bucket"].to_numpy()] += own["n"].to_numpy()
            model[:, i] = np.log(n / n.sum())
        else:
            model[:, i] = -2 * np.log(BUCKETS)  # nothing known: below "other"
    return model.astype(np.float32)


def _spoken_for(said: Column, languages: Sequence[str], trust: float) -> Column:
    """Log likelihood of a statement under each language; a missing or unknown one says nothing."""
    wrong = (1 - trust) / len(languages)
    each = [F.when(said == language, F.lit(float(np.log(trust)))).otherwise(F.lit(float(np.log(wrong))))
            for language in languages] + [F.lit(float(np.log(1 / (len(languages) + 1))))]
    return F.when(said.isin(*languages), F.array(*each)).otherwise(F.array(*[F.lit(0.0)] * len(each)))


def _added(*parts: Column) -> Column:
    total = parts[0]
    for part in parts[1:]:
        total = F.zip_with(total, part, lambda a, b: a + b)
    return total


def identify_language(docs: DataFrame, languages: Sequence[str], text_col: str = "text",
                      declared_col: str | None = None, address_col: str | None = None, host_col: str | None = None,
                      per_language: int = 2000, trust: Trust = Trust()) -> DataFrame:
    """``docs`` with ``language`` (one of ``languages`` or "other"), ``probability`` and ``accepted``.

    The text model is fitted on rows with a declared language. Priors are
    smoothed in steps: a host's own counts of text evidence are added to those
    of all documents. Null hosts, unknown declared languages and addresses
    without a known suffix give no evidence. Texts without letters (null and
    empty ones too) aren't accepted, nor are those in no known language. Ties
    go to the language named first. All rows and columns come back.
    """
    languages = list(languages)
    names = [*languages, OTHER]
    label = declared_col or "_none"
    source = docs if declared_col else docs.withColumn("_none", F.lit(None).cast("string"))
    model = docs.sparkSession.sparkContext.broadcast(text_model(source, languages, text_col, label, per_language))
    most = trust.letters

    @F.pandas_udf("array<double>")
    def text_evidence(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = model.value
        for batch in texts:
            rows = []
            for text in batch:
                groups = letter_groups(text)
                rows.append(table[groups].mean(axis=0, dtype=np.float64) * min(len(groups), most) if len(groups) else None)
            yield pd.Series(rows, dtype=object)

    host = F.col(host_col).cast("string") if host_col else F.lit(None).cast("string")
    suffix = F.lit(None).cast("string")
    if address_col:
        last = F.regexp_extract(F.lower(F.col(address_col)), r"://[^/?#:]*\.([a-z]+)(?:[/?#:]|$)", 1)
        suffix = F.create_map(*[F.lit(x) for pair in SUFFIX_LANGUAGES.items() for x in pair])[last]
    spoken = _added(_spoken_for(F.col(label), languages, trust.declared), _spoken_for(suffix, languages, trust.suffix))
    evidence = (source.withColumn("_text", text_evidence(text_col)).withColumn("_host", host)
                .withColumn("_all", _added(F.col("_text"), spoken)))
    best = F.array_position("_all", F.array_max("_all")).cast("int")
    hosts = staged(evidence.where("_text is not null").groupBy("_host", best.alias("_best")).count(), "language-hosts")
    total = {r["_best"]: r["n"] for r in hosts.groupBy("_best").agg(F.sum("count").alias("n")).collect()}
    documents = sum(total.values())
    wide = [(total.get(i + 1, 0) + 1) / (documents + len(names)) for i in range(len(names))]
    own = [F.sum(F.when(F.col("_best") == i + 1, F.col("count")).otherwise(0)) for i in range(len(names))]
    priors = (hosts.where("_host is not null").groupBy("_host").agg(F.array(*[
        F.log((n + trust.host_weight * p) / (F.sum("count") + trust.host_weight)) for n, p in zip(own, wide)])
        .alias("_prior")).withColumnRenamed("_host", "_known_host"))
    fused = _added(F.col("_all"), F.coalesce("_prior", F.array(*[F.lit(float(np.log(p))) for p in wide])))
    top = F.array_max("_sum")
    share = 1 / F.aggregate("_sum", F.lit(0.0), lambda s, x: s + F.exp(x - top))
    place = F.array_position("_sum", top).cast("int")
    return (evidence.join(priors, F.col("_host") == F.col("_known_host"), "left").withColumn("_sum", fused)
            .withColumns({"language": F.coalesce(F.get(F.array(*map(F.lit, names)), place - 1), F.lit(OTHER)),
                          "probability": F.coalesce(share, F.lit(0.0))})
            .withColumn("accepted", (F.col("language") != OTHER) & (F.col("probability") >= trust.accept))
            .drop("_none", "_text", "_host", "_all", "_known_host", "_prior", "_sum"))
