"""URL filtering by host and path rules and a learned classifier.

Hand-made rules decide the hosts they name. Every other URL is judged by
logistic regression on hashed character n-grams of its host and path, fitted
to a small table of labelled URLs. Everything runs as DataFrame expressions
and Spark ML inside the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.labelled_urls import ORDINARY, UNWANTED
from starweave.session import read_table

#: What to do with a host (and its subdomains) below a path.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
         "com/fr/": "allow", "com/de/": "block"}

def host_of(url: Column) -> Column:
    """Host of a URL with A-Z in lower case; empty without ``://`` or for null."""
    return F.translate(F.regexp_extract(_known(url), r"(?s)^.*?://([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Path of a URL as written; empty without ``://`` or for null."""
    return F.regexp_extract(_known(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _known(url: Column) -> Column:
    return F.coalesce(url, F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits: its host is the URL's or a parent domain of
    it, and the path starts with the rule's. Null if none fits."""
    def fits(rule: str) -> Column:
        domain, slash, below = rule.partition("/")
        return F.concat(F.lit("."), host).endswith("." + domain) & path.startswith(slash + below)

    ordered = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in ordered], F.lit(None).cast("string"))


def ngrams(text: Column, widths=(3, 4, 5)) -> Column:
    """Array of the character n-grams of ``text`` with a blank at both ends."""
    marked = F.concat(F.lit(" "), F.trim(text), F.lit(" "))

    def of_width(width: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - width + 1, F.lit(1)))
        return F.transform(starts, lambda at: F.substring(marked, at, F.lit(width)))

    return F.flatten(F.array(*map(of_width, widths)))


def url_features(urls: DataFrame, buckets: int) -> DataFrame:
    """Adds ``features``: hashed n-grams of host and path.

    A word means the same in both, so their n-grams are not told apart. Digits
    count as one character, and the last label of a host is left out: a
    country or a reserved name says nothing about the page.
    """
    words = F.concat_ws("/", F.regexp_replace("host", r"^www\.|\.[^.]*$", ""), F.lower(F.ltrim("path", F.lit("/"))))
    grams = ngrams(F.regexp_replace(F.regexp_replace(words, "[0-9]", "0"), "[^\\p{L}0]+", " "))
    hashed = HashingTF(numFeatures=buckets, binary=True, inputCol="grams", outputCol="counts") \
        .transform(urls.withColumn("grams", grams))
    return Normalizer(inputCol="counts", outputCol="features").transform(hashed).drop("grams", "counts")


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str] = RULES,
                buckets: int = 1 << 16, threshold: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_score`` for every page.

    ``labelled`` is a small table ``host, path, blocked`` (0.0 or 1.0) to learn
    from. A URL that is null or has no ``://`` has empty host and path, fits no
    rule and is allowed, since nothing speaks against it. Repeated rows are
    judged alike, and columns other than ``page_id`` and ``url`` are ignored.
    """
    model = LogisticRegression(featuresCol="features", labelCol="blocked", regParam=0.0003,
                               standardization=False,
                               maxIter=50).fit(url_features(labelled, buckets))
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"),
                        path_of(F.col("url")).alias("path"))
    scored = model.transform(url_features(urls, buckets))
    score = F.when(F.col("host") == "", 0.0).otherwise(vector_to_array("probability")[1])
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    verdict = reduce(lambda other, v: other.when(F.col("rule").isin([r for r in rules if rules[r] == v]), v),
                     ("allow", "block"), F)
    return (scored.select("page_id", "host", "path", rule.alias("rule"), score.alias("block_score"))
            .select("page_id", "host", "path", "rule",
                    verdict.when(F.col("block_score") >= threshold, "block").otherwise("allow")
                    .alias("verdict"), "block_score"))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``host, path, blocked`` of the URLs labelled by hand."""
    rows = [(url, blocked) for urls, blocked in ((UNWANTED, 1.0), (ORDINARY, 0.0)) for url in urls]
    return spark.createDataFrame(rows, "url string, blocked double").select(
        host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "blocked")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for the URL of every row of ``pages``, before any page
    is fetched or parsed."""
    return filter_urls(read_table(spark, tables_dir, "pages"), labelled_urls(spark))
