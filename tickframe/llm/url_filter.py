"""Allow or block URLs by host and path rules, and elsewhere by a learned score.

The score is a logistic regression on hashed character n-grams of host and
path, fitted on a small table of labelled URLs.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.common import read_table

#: (host, path, verdict); a rule fits its host, all subdomains and every path that starts with its path.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: Words of gambling, adult, pirate, advert, loan and medicine sites.
BLOCKED_WORDS = (
    "casino", "poker", "bets", "betting", "slots", "jackpot", "roulette", "lottery", "bingo", "bonus",
    "adult", "porn", "xxx", "sex", "cams", "escort", "nude", "erotic", "hookup", "milf",
    "torrent", "warez", "crack", "keygen", "pirate", "cheats", "serials", "nulled", "free-movies", "free-money",
    "ads", "adserver", "tracker", "track", "pixel", "click", "popup", "banner", "spam", "link-farm",
    "payday", "loans", "credit-fix", "get-rich", "win-prizes", "viagra", "pills", "cialis", "replica", "cheap-meds",
)
#: Words of ordinary sites.
ALLOWED_WORDS = (
    "news", "weather", "library", "university", "recipes", "history", "science", "garden", "museum", "football",
    "travel", "council", "data", "health", "birds", "herald", "view", "post", "star", "translation",
    "school", "music", "film", "books", "sport", "press", "journal", "docs", "wiki", "blog",
    "software", "maps", "bank", "hospital", "energy", "research", "art", "cooking", "forum", "times",
    "bbc", "gov", "parliament", "railway", "church", "nature", "economy", "archive", "photo", "market",
)
FEATURES = 1 << 14
GRAM_SIZES = (3, 4, 5)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The default training table: ``url`` and ``label`` (1: block), each word alone and beside others of its list."""
    forms = ("https://www.{0}.com/en/12", "http://{0}-{1}.net/de/345.html", "https://{0}{1}.example.org/fr/6/", "http://m.{1}.{0}.co.uk/{1}/78?page=2",
             "https://www.{1}{0}.info/", "https://example.com/{0}/{1}.html")
    pairs = [(words[i], words[(i + step) % len(words)], label) for words, label in ((BLOCKED_WORDS, 1.0), (ALLOWED_WORDS, 0.0))
             for i in range(len(words)) for step in (1, 7)]
    return spark.createDataFrame([(form.format(a, b), label) for a, b, label in pairs for form in forms], "url string, label double")


def host_of(url: Column) -> Column:
    """Lower-case host; empty for null or a URL without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _grams(text: Column) -> Column:
    """All character n-grams of a text, its ends marked."""
    marked = F.concat(F.lit("^"), text, F.lit("$"))

    def of(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - (size - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.substring(marked, i, F.lit(size)))
    return F.flatten(F.array(*map(of, GRAM_SIZES)))


def _features(urls: DataFrame) -> DataFrame:
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    return urls.withColumn("url_grams", F.concat(
        F.transform(_grams(host), lambda g: F.concat(F.lit("h"), g)),
        F.transform(_grams(F.regexp_replace(path, "[0-9]+", "0")), lambda g: F.concat(F.lit("p"), g))))


def fit_url_model(labelled: DataFrame) -> PipelineModel:
    """Fit on ``url`` and ``label`` (1: block); the table is meant to hold hundreds of rows."""
    stages = [HashingTF(inputCol="url_grams", outputCol="url_features", numFeatures=FEATURES, binary=True),
              LogisticRegression(featuresCol="url_features", labelCol="label", regParam=0.01, maxIter=50,
                                 probabilityCol="url_probability", rawPredictionCol="url_margin",
                                 predictionCol="url_class")]
    return Pipeline(stages=stages).fit(_features(labelled.coalesce(1)).cache())


def judge_urls(pages: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` of each row.

    The longest rule (host and path) that fits decides; without one the model
    blocks at a score of 0.5 or more.  Null and malformed URLs have empty host and
    path, fit no rule and get the model's verdict.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    ranked = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    fits = [(((host == h) | host.endswith("." + h)) & path.startswith(p), h + p, verdict) for h, p, verdict in ranked]
    rule = F.coalesce(*[F.when(fit, F.lit(name)) for fit, name, _ in fits]) if fits else F.lit(None).cast("string")
    verdict = reduce(lambda rest, x: F.when(F.col("rule") == x[1], x[2]).otherwise(rest), fits,
                     F.when(F.col("block_score") >= 0.5, "block").otherwise("allow"))
    return (model.transform(_features(pages.select("page_id", "url")))
            .select("page_id", host.alias("host"), path.alias("path"), rule.alias("rule"),
                    vector_to_array("url_probability")[1].alias("block_score"))
            .select("page_id", "host", "path", "rule", verdict.alias("verdict"), "block_score"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts for the URLs of the whole ``pages`` table."""
    return judge_urls(read_table(spark, root, "pages"), fit_url_model(labelled_urls(spark)))
