"""URL filter: host and path rules, and a logistic regression on hashed character n-grams for the rest.

The model is trained from a small table of labelled URLs (at most ``MAX_LABELLED`` rows)
with Spark's own logistic regression. Scoring is one column expression: each n-gram of host
and path picks a weight by its hash.

Defined results: a null URL, or one without ``://``, has an empty host and path; no rule
fits it and the model sees no n-gram, so its verdict is the model's intercept; repeated rows
get equal verdicts; an empty table gives an empty result; other columns play no part.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LABELLED = 10_000
N_FEATURES, SIZES = 4096, (3, 4, 5)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


#: In order of the rule table: host, path, verdict.
RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


class UrlModel(NamedTuple):
    weights: tuple[float, ...]
    intercept: float


def split_url(urls: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` to a table with a ``url``."""
    part = lambda n: F.coalesce(F.regexp_extract("url", r"://([^/?#]*)([^?#]*)", n), F.lit(""))
    return urls.withColumn("host", F.translate(part(1), UPPER, LOWER)).withColumn("path", part(2))


def ngram_buckets() -> Column:
    """Hash buckets of the distinct 3- to 5-grams of host and path; the ends of both are marked."""
    marked = F.concat(F.lit("^"), "host", F.lit("|"), F.lower("path"), F.lit("$"))

    def grams_of(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.pmod(F.hash(F.substring(marked, i, F.lit(n))), F.lit(N_FEATURES)))

    grams = [grams_of(n) for n in SIZES]
    empty = (F.col("host") == "") & (F.col("path") == "")
    return F.when(empty, F.array().cast("array<int>")).otherwise(F.array_distinct(F.concat(*grams)))


def dense_row(buckets: str, value: Column) -> Column:
    """An array over all features with ``value`` at the (sorted) buckets and 0 elsewhere."""
    zeros = lambda n: F.array_repeat(F.lit(0.0), n.cast("int"))
    ends = F.concat(buckets, F.array(F.lit(N_FEATURES)))
    starts = F.concat(F.array(F.lit(-1)), buckets)
    runs = F.zip_with(starts, ends, lambda a, b: F.concat(F.when(a >= 0, F.array(value)).otherwise(F.array().cast("array<double>")), zeros(b - a - 1)))
    return F.flatten(runs)


def train(labelled: DataFrame, regularization: float = 1e-4) -> UrlModel:
    """Fit the model on (url, blocked 0/1). Rows without a label are left out."""
    rows = labelled.where(F.col("blocked").isNotNull()).select("url", F.col("blocked").cast("double").alias("label"))
    if rows.limit(MAX_LABELLED + 1).count() > MAX_LABELLED:
        raise ValueError(f"train takes at most {MAX_LABELLED} labelled URLs")
    rows = split_url(rows).withColumn("buckets", ngram_buckets())
    # each URL has length 1, so long paths weigh no more than short ones
    scaled = rows.withColumn("buckets", F.sort_array("buckets")).select(
        "label", dense_row("buckets", 1 / F.sqrt(F.greatest(F.size("buckets"), F.lit(1)))).alias("x")
    ).coalesce(1)
    fitted = LogisticRegression(regParam=regularization, maxIter=25, standardization=False).fit(
        scaled.select("label", array_to_vector("x").alias("features"))
    )
    return UrlModel(tuple(fitted.coefficients.toArray().tolist()), float(fitted.intercept))


def block_score(model: UrlModel) -> Column:
    """Log-odds that a URL is to be blocked."""
    # one text literal, turned into an array once, instead of thousands of expressions
    weights = F.split(F.lit(",".join(map(repr, model.weights))), ",").cast("array<double>")
    total = F.aggregate("buckets", F.lit(0.0), lambda sum_, b: sum_ + F.get(weights, b))
    return total / F.sqrt(F.greatest(F.size("buckets"), F.lit(1))) + F.lit(model.intercept)


def fitting_rule(rules: tuple[Rule, ...] = RULES) -> Column:
    """(name, verdict) of the longest rule that fits host and path, else null."""
    choice = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        host = (F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))
        value = F.struct(F.lit(rule.host + rule.path).alias("name"), F.lit(rule.verdict).alias("verdict"))
        choice = F.when(host & F.startswith("path", F.lit(rule.path)), value).otherwise(choice)
    return choice


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per page (page_id, url): host, path, the rule that decides, the verdict, and the model's score."""
    model = train(labelled)
    df = split_url(pages.select("page_id", "url")).withColumn("buckets", ngram_buckets())
    df = df.withColumn("score", block_score(model)).withColumn("fit", fitting_rule(rules))
    by_model = F.when(F.col("score") > 0, "block").otherwise("allow")
    return df.select(
        "page_id", "host", "path", F.col("fit.name").alias("rule"), F.coalesce("fit.verdict", by_model).alias("verdict"), "score"
    )
