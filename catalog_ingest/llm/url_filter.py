"""URL filter: explicit host and path rules, then logistic regression on hashed character n-grams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
Rule = tuple[str, str, str]  # host, path, verdict

# Starter set of labelled URLs, made up for training: what spam hosts and ordinary sites are called.
LABELLED_URLS = """
block http://www.cheap-pills-online.example/buy
block http://cheap-meds.example/order.html
block https://pills-discount.example/viagra
block http://buy-pharmacy-pills.example/
block https://no-prescription-meds.example/cheap
block http://casino-bonus.example/play
block https://www.online-casino.example/slots
block http://win-big-casino.example/jackpot
block https://casino-win-now.example/free-spins
block http://poker-win.example/bonus
block https://best-slots.example/casino
block http://spam-links.example/farm
block https://link-farm.example/seo
block http://content-farm-spam.example/a1
block https://spam-blog.example/xxx
block http://free-farm-links.example/backlinks
block https://xxx-videos.example/free
block http://adult-cams.example/live
block https://hot-singles-adult.example/join
block http://replica-watches.example/cheap
block https://cheap-replica-bags.example/sale
block http://payday-loans-fast.example/apply
block https://fast-cash-loans.example/now
block http://free-crypto-giveaway.example/claim
block https://win-free-phone.example/prize
block http://miracle-weight-loss.example/pills
block https://keygen-crack-download.example/free
block http://torrent-crack.example/serial
allow https://www.library.example/catalogue/12
allow https://news.example/en/2021/05/story.html
allow http://blog.gardening.example/en/roses
allow https://www.university.example/physics/
allow https://docs.python-guide.example/tutorial
allow http://m.weather.example/de/berlin
allow https://museum.example/fr/expositions
allow https://www.cityhall.example/es/servicios
allow http://history.example/en/412
allow https://blog.travel.example/en/625.html
allow https://recipes.example/bread/sourdough
allow http://www.hospital.example/contact
allow https://forum.photography.example/thread/771
allow https://m.football.example/fr/resultats
allow http://science.example/en/articles/77
allow https://www.orchestra.example/programme
allow http://blog.mathematics.example/es/253
allow https://encyclopedia.example/wiki/River
allow https://www.bookshop.example/novels?page=2
allow http://kids.example/stories/fox
allow https://council.example/minutes/2020
allow https://the-times-archive.example/1901
allow http://maps.example/en/853/
allow https://www.theatre.example/tickets
allow http://trains.example/timetable#top
allow https://astronomy.example/en/moon
allow https://m.cinema.example/de/filme
allow http://school.example/en/lessons/9
"""


def labelled_urls(spark: SparkSession, table: str = LABELLED_URLS) -> DataFrame:
    """``url, blocked`` from lines ``block URL`` or ``allow URL``."""
    lines = spark.range(1).select(F.explode(F.split(F.lit(table.strip()), "\n")).alias("line"))
    return lines.select(F.substring_index("line", " ", -1).alias("url"),
                        F.startswith("line", F.lit("block")).cast("double").alias("blocked"))


def with_host_and_path(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Adds ``host`` (A-Z lower-cased) and ``path``; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url_col, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return urls.withColumns({
        "host": F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
        "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def _ngrams(text: Column, kind: str, sizes: Sequence[int]) -> Column:
    marked = F.concat(F.lit("^"), text, F.lit("$"))

    def of_size(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - (n - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(f"{kind}:"), F.substring(marked, i, F.lit(n))))

    return F.concat(*map(of_size, sizes))


def _with_ngrams(urls: DataFrame) -> DataFrame:
    return urls.withColumn("_ngrams", F.concat(_ngrams(F.col("host"), "h", (3, 4, 5)), _ngrams(F.col("path"), "p", (3, 4))))


def train_url_model(labelled: DataFrame, buckets: int = 1 << 14) -> PipelineModel:
    """Fit on ``url, blocked`` (1.0 or 0.0); rows with a null in either are left out."""
    rows = _with_ngrams(with_host_and_path(labelled.where("url is not null and blocked is not null")))
    stages = [HashingTF(inputCol="_ngrams", outputCol="_features", numFeatures=buckets, binary=True),
              LogisticRegression(featuresCol="_features", labelCol="blocked", probabilityCol="_probability",
                                 rawPredictionCol="_raw", predictionCol="_predicted", regParam=0.01, maxIter=50)]
    return Pipeline(stages=stages).fit(rows)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The rule (``rule, verdict``) that fits a URL with the longest text; null if none does."""
    fitting = [F.when(((host == h) | F.endswith(host, F.lit(f".{h}"))) & F.startswith(path, F.lit(p)),
                      F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
               for h, p, verdict in sorted(rules, key=lambda r: len(r[0] + r[1]), reverse=True)]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def filter_urls(pages: DataFrame, model: PipelineModel, rules: Sequence[Rule], url_col: str = "url",
                threshold: float = 0.5) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` and the model's ``block_probability``.

    A rule fits its host and all subdomains when the path starts with the
    rule's; the longest decides, and of equally long ones the first named.
    Without a rule the model decides. Null and malformed URLs have an empty host
    and path and are judged by the model like any other.
    """
    names = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "block_probability")]
    judged = model.transform(_with_ngrams(with_host_and_path(pages, url_col)))
    score = vector_to_array("_probability")[1]
    fit = longest_rule(F.col("host"), F.col("path"), rules)
    return judged.select(*[F.col(f"`{c}`") for c in names], "host", "path", fit["rule"].alias("rule"),
                         F.coalesce(fit["verdict"], F.when(score >= threshold, "block").otherwise("allow"))
                         .alias("verdict"), score.alias("block_probability"))
