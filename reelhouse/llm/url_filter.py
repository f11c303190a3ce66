"""Allow or block urls by host and path rules, and by a model where no rule fits.

The model is a logistic regression on hashed character n-grams of host and path, fitted on a
small table of labelled urls. Everything runs as DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

ALLOW, BLOCK = "allow", "block"
GRAM = 4
FEATURES = 1 << 16
#: A url is blocked from this probability on, so names unlike any labelled one are allowed.
LEAST_SURE = 0.8
#: Hand-labelled examples: names of hosts that sell, bet, spam or track, and of ordinary ones.
BLOCKED_NAMES = (
    "casino casino-win online-casino win-casino slots lucky-slots jackpot free-bets sports-bets best-bets betting poker-win "
    "cheap-pills pills buy-pills pharma-cheap viagra cheap-meds diet-pills adult adult-x adult-cams xxx porn hot-cams escort "
    "spam spam-farm link-farm seo-links ads ads-track track-ads click-track popup-ads adserver tracker free-money win-prize "
    "get-rich payday-loans cheap-loans crypto-win fake-watches replica-bags free-download-crack warez torrent-free"
).split()
ALLOWED_NAMES = (
    "news daily-news library museum university school weather recipes cooking garden travel maps history science physics "
    "biology medicine hospital city council government parliament court law economics market-report finance sports football "
    "chess music concert theatre cinema books reading poetry writing language dictionary encyclopedia archive forum community "
    "blog journal magazine photo art design architecture engineering software docs developer python data research institute "
    "travel-guide railway airport bakery bookshop theology geometry climate ocean forest birds gardening-tips family-history radio podcast"
).split()
#: Where a name may stand (``*``) in host and path.
FORMS = (
    ("*.example.com", "/en/1204"),
    ("www.*.example.org", "/de/77.html"),
    ("m.*.example.net", "/fr/5310/"),
    ("blog.*.example.com", "/es/9"),
    ("www.example.com", "/en/*/1204"),
    ("example.org", "/*.html"),
    ("m.example.net", "/fr/5310/*"),
    ("blog.example.com", "/*/"),
)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled table: ``host``, ``path`` and ``label`` (1: block).

    Each name stands in hosts with ordinary paths, and in paths of ordinary hosts, so both can decide.
    """
    hosts = [(name, label) for names, label in ((BLOCKED_NAMES, 1.0), (ALLOWED_NAMES, 0.0)) for name in names]
    named = spark.createDataFrame(hosts, "name string, label double")
    forms = F.explode(F.array(*[F.array(F.lit(host), F.lit(path)) for host, path in FORMS])).alias("form")
    filled = lambda i: F.replace(F.col("form")[i], F.lit("*"), F.col("name"))
    return named.select("name", "label", forms).select(filled(0).alias("host"), filled(1).alias("path"), "label")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def grams(host: Column, path: Column) -> Column:
    """Character n-grams of ``^host/path$``, with all digits alike."""
    text = F.translate(F.concat(F.lit("^"), host, path, F.lit("$")), "123456789", "000000000")
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (GRAM - 1), F.lit(1)))
    return F.transform(starts, lambda at: F.substring(text, at, F.lit(GRAM)))


def fit_model(labelled: DataFrame) -> PipelineModel:
    """Fit on rows of ``host``, ``path`` and ``label``."""
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(regParam=0.002, maxIter=60, threshold=LEAST_SURE)
    return Pipeline(stages=[hashed, regression]).fit(labelled.withColumn("grams", grams(F.col("host"), F.col("path"))))


def longest_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or NULL.

    A rule such as ``example.com/en/`` fits its host and all subdomains, if the path starts with
    the rule's. Rules are configuration: a list short enough for one expression.
    """
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, slash, start = rule.partition("/")
        at_host = (host == name) | host.endswith("." + name)
        fits.append(F.when(at_host & path.startswith(slash + start), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def judge_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str]], model: PipelineModel, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Host, path, rule and verdict for every row.

    Returns the id, ``host``, ``path``, ``rule`` (NULL where the model decides) and ``verdict``. A NULL url, or
    one without ``://``, has an empty host and path, and the model judges those. Repeated rows
    stay, other columns are ignored.
    """
    parts = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    parts = parts.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)).withColumn("grams", grams(F.col("host"), F.col("path")))
    judged = model.transform(parts)
    by_model = F.when(F.col("prediction") == 1, F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return judged.select(id_col, "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", by_model).alias("verdict"))
