"""Quality rules: a threshold table compiled into Spark column expressions.

Every measure is a built-in SQL expression over one row, so the whole job is one scan
of the texts without a shuffle.

Defined results: a null text counts as empty; an empty text has no words and fails the
length rule; repeated rows are judged one by one; an empty table gives an empty result;
other columns of the input, whatever their names, play no part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.tables import WORD, read_table, text_or_empty

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the be to of and that with in is it for was on are as by this "
    "de la le les et des en un une du que est pour dans "
    "der die und das von zu den mit ist ein des auf für nicht "
    "el los las y por con una se del no"
)

#: Words per repeated window, and the limits that every text has to meet first.
WINDOW, MIN_WORDS, MAX_REPEATED_PERCENT = 8, 20, 30

#: (measure, lowest value allowed, highest value allowed) of a text that passes the base limits; None: no limit.
RULES = (
    ("mean_word_chars", 2.0, 16.0),
    ("symbol_ratio", None, 0.1),
    ("stop_word_ratio", 0.02, None),
    ("dup_line_ratio", None, 0.5),
)


def _next(array: str, by: int) -> Column:
    return F.slice(F.col(array), F.lit(by + 1), F.greatest(F.size(array), F.lit(1)))


def with_repeated_words(df: DataFrame, words: str, out: str) -> DataFrame:
    """Add the number of words that lie in a window of 8 words found twice or more in the text.

    Windows are compared by 64-bit hashes, built by doubling: two words, four, eight. Only
    texts with a repeated window pay for the sort that finds where the repeats lie.
    """
    df = df.withColumn("_h1", F.transform(words, lambda w: F.xxhash64(w)))
    for half in (1, 2, 4):
        df = df.withColumn(f"_h{2 * half}", F.zip_with(f"_h{half}", _next(f"_h{half}", half), lambda a, b: F.xxhash64(a, b)))
    df = df.withColumn("_all", F.slice("_h8", F.lit(1), F.greatest(F.size("_h8") - (WINDOW - 1), F.lit(0))))
    repeats = F.size(F.array_distinct("_all")) < F.size("_all")
    df = df.withColumn("_at", F.when(repeats, F.sort_array(F.transform("_all", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    df = df.withColumn("_same", F.zip_with("_at", _next("_at", 1), lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))))
    df = df.withColumn("_twice", F.zip_with("_same", F.concat(F.array(F.lit(False)), "_same"), lambda a, b: a | b))
    df = df.withColumn("_starts", F.sort_array(F.filter(F.zip_with("_at", "_twice", lambda a, t: F.when(t, a["i"])), lambda i: i.isNotNull())))
    covered = F.zip_with("_starts", _next("_starts", 1), lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    count = F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)
    return df.withColumn(out, F.coalesce(count, F.lit(0).cast("long"))).drop(
        "_h1", "_h2", "_h4", "_h8", "_all", "_at", "_same", "_twice", "_starts"
    )


def measure(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the counts and ratios that rules refer to."""
    text = text_or_empty("_text")
    df = docs.select("doc_id", F.col("text").alias("_text"))
    df = df.withColumn("_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    df = df.withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)))
    stop = [w for w in dict.fromkeys(STOP_WORDS.split())]
    df = df.select(
        "doc_id",
        "_words",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("_words", lambda w: F.lower(w).isin(stop))).cast("long").alias("n_stop_words"),
    )
    df = with_repeated_words(df, "_words", "n_repeat_words").drop("_words")
    words = F.greatest("n_words", F.lit(1))
    return df.withColumns({
        "mean_word_chars": F.col("word_chars") / words,
        "symbol_ratio": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "stop_word_ratio": F.col("n_stop_words") / words,
        "dup_line_ratio": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    })


def verdict(rules=RULES) -> Column:
    """The rule table as one boolean expression over the columns of :func:`measure`."""
    checks = [F.col(name) >= low for name, low, _ in rules if low is not None]
    checks += [F.col(name) <= high for name, _, high in rules if high is not None]
    return reduce(lambda a, b: a & b, checks, F.lit(True))


def judge(docs: DataFrame, rules=RULES) -> DataFrame:
    """All measures of each document, whether it fails the base limits, and whether it is kept.

    The result can be filtered at no extra cost: each row's measures come out of a one-element
    ``explode``, into which Spark moves no filter and so does not work them out again.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = measure(docs).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & verdict(rules))
    return judged.select(F.explode(F.array(F.struct("*"))).alias("_judged")).select("_judged.*")


def keep_good(docs: DataFrame, rules=RULES) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    # the whole row takes the place of the id, so rows with null or repeated ids are judged one by one
    rows = docs.select(F.struct("*").alias("doc_id"), "text")
    return judge(rows, rules).where("kept").select("doc_id.*")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document: its counts, whether it fails the base limits and whether it is kept."""
    return judge(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words", "n_lines",
    )
