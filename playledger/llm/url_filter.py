"""Deciding by its address alone whether a page may be used.

Rules decide first. Where none fits, a logistic regression on hashed character n-grams of host and path does,
trained on a small table of labelled addresses.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (verdict, host, path): a rule fits its host and all subdomains, for paths that start with the rule's.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

#: Invented addresses under domains that are reserved for examples.
BLOCKED_URLS = (
    "https://spam-links.example.org/en/12",
    "http://link-farm.example.com/fr/7",
    "https://spam.example.net/es/301",
    "https://seo-spam-farm.example.com/en/88?ref=x",
    "http://casino-bonus.example.org/en/win",
    "https://www.online-casino.example.com/de/5",
    "https://free-poker.example.net/en/44",
    "https://cheap-pills.example.org/en/buy",
    "http://pills-shop.example.com/es/9",
    "https://adult-xxx.example.com/en/2",
    "https://www.xxx-video.example.org/fr/61",
    "http://payday-loans.example.net/en/apply",
    "https://fast-loans.example.org/en/70",
    "https://warez-torrent.example.com/en/13",
    "https://torrent-crack.example.net/de/21",
    "http://replica-watches.example.org/en/sale",
)
ALLOWED_URLS = (
    "https://www.news.example.com/en/12",
    "http://blog.garden.example.org/fr/7",
    "https://m.weather.example.net/es/301",
    "https://docs.library.example.com/en/88?ref=x",
    "http://museum.example.org/en/visit",
    "https://www.university.example.com/de/5",
    "https://forum.cycling.example.net/en/44",
    "https://recipes.example.org/en/bread.html",
    "http://www.theatre.example.com/es/9",
    "https://blog.travel.example.com/en/2#top",
    "https://www.history.example.org/fr/61",
    "http://science.example.net/en/physics",
    "https://health.example.org/en/70",
    "https://wiki.example.com/en/13",
    "https://m.music.example.net/de/21/",
    "http://www.school.example.org/en/open-day",
)

FEATURES = 1 << 14


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of an address; both are empty if it is null or has no ``://``."""
    shape = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, shape, k), F.lit("")) for k in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest rule that fits, as a structure of length, rule and verdict; null if none does."""
    fits = [
        F.when(
            ((host == F.lit(name)) | host.endswith("." + name)) & path.startswith(start),
            F.struct(F.lit(len(name + start)).alias("length"), F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, name, start in rules
    ]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def _grams(host: Column, path: Column) -> Column:
    """Character 3- and 4-grams of host and path, each part marked at its ends."""

    def cut(text: Column, n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.char_length(text) - (n - 1), F.lit(1)))
        return F.transform(starts, lambda k: F.substring(text, k, F.lit(n)))

    ends = (F.concat(F.lit("<"), host, F.lit(">")), F.concat(F.lit("["), path, F.lit("]")))
    return F.concat(*(cut(text, n) for text in ends for n in (3, 4)))


def _features(urls: DataFrame) -> DataFrame:
    host, path = host_and_path(F.col("url"))
    rows = urls.withColumn("host", host).withColumn("path", path)
    rows = rows.withColumn("grams", _grams(F.col("host"), F.col("path")))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(rows)


def train(spark: SparkSession, blocked: tuple[str, ...] = BLOCKED_URLS, allowed: tuple[str, ...] = ALLOWED_URLS) -> LogisticRegressionModel:
    """Fit the regression on labelled addresses."""
    rows = [(url, 1.0) for url in blocked] + [(url, 0.0) for url in allowed]
    labelled = _features(spark.createDataFrame(rows, "url string, label double").coalesce(1))
    return LogisticRegression(regParam=0.01, maxIter=50).fit(labelled)


def judge_urls(pages: DataFrame, model: LogisticRegressionModel, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Whether each row's ``url`` is allowed.

    Returns page_id, host, path, rule (null if none fits), verdict (the rule's, else the model's) and block_score,
    the model's probability of a block. Addresses without a host have only the model's verdict. Rows that repeat
    are judged each for itself.
    """
    scored = model.transform(_features(pages.select("page_id", "url")))
    fit = matching_rule(F.col("host"), F.col("path"), rules)
    scored = scored.select("page_id", "host", "path", fit.alias("fit"), vector_to_array("probability")[1].alias("block_score"))
    own = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", own).alias("verdict"), "block_score"
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages may be used, judged by their addresses."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), train(spark))
