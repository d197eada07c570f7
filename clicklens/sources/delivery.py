"""Click logs delivered as CSV files, landed as one clean click table.

Deliveries come from several senders, so the files of one log can order their columns
differently. Each file's first line names its columns, and every field is found by that name.
A line that does not read as the log's types, or breaks a rule for valid clicks, is set aside
with its text and the reason, and never stops the job.

The lines are parsed once, into a table below the run's folder that marks the good ones, in
the order they come, so that no task has to sort them; the clean table is made from the good ones. A finished run is reused for the same files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.schema import CLICK_LOG_SCHEMA, SCORING_LOG_SCHEMA
from clicklens.sources.clicks import click_row_problem, once_per_click, scoring_row_problem
from clicklens.sources.store import committed_attempt, input_fingerprint, new_attempt_name, work_dir

DELIVERED_COLUMNS = [
    "split", "click_id", "ip", "app", "device", "os", "channel", "click_time", "attributed_time", "is_attributed",
]

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
TIME = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?$"


def _fields(line: str) -> Column:
    """Fields of a line. No value of a click log holds a comma, so quotes can simply go."""
    return F.split(F.regexp_replace(line, r'["\r\x{FEFF}]', ""), ",", -1)


def read_lines(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """(file, text, fields, is_header) of every line below ``path``; a header names all of ``names``."""
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    lines = lines.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("text"), _fields("value").alias("fields"))
    missing = F.array_except(F.array(*map(F.lit, names)), F.transform("fields", F.trim))
    return lines.withColumn("is_header", F.size(missing) == 0)


def column_orders(lines: DataFrame) -> DataFrame:
    """(file, order): the column names of each file in the order of its fields."""
    headers = lines.where("is_header").groupBy("file").agg(F.min("fields").alias("order"))
    return headers.select("file", F.transform("order", F.trim).alias("order"))


def _typed(field: Column, kind: T.DataType) -> Column:
    """The field as ``kind``, null if it does not read as one. Times are UTC."""
    if isinstance(kind, T.TimestampType):
        return F.when(field.rlike(TIME), F.concat(field, F.lit("Z")).try_cast(kind))
    return F.when(field.rlike(WHOLE_NUMBER), field.try_cast(kind))


def parse_lines(lines: DataFrame, orders: DataFrame, schema: T.StructType, rule: Column) -> DataFrame:
    """Each line's values by column name, and in ``reason`` why the line is not valid, else null."""
    rows = lines.where("NOT is_header").join(orders, "file", "left")
    raw = {f.name: F.nullif(F.trim(F.get("fields", F.array_position("order", F.lit(f.name)).cast("int") - 1)), F.lit("")) for f in schema}
    rows = rows.select("file", "text", "fields", "order", *[value.alias(f"_{name}") for name, value in raw.items()])
    rows = rows.select("*", *[_typed(F.col(f"_{f.name}"), f.dataType).alias(f.name) for f in schema])
    key = schema[0].name
    reason = F.when(F.col("order").isNull(), "the file has no header with all columns")
    reason = reason.when(F.size("fields") != F.size("order"), F.concat(F.size("fields"), F.lit(" fields, but "), F.size("order"), F.lit(" columns")))
    for f in schema:
        reason = reason.when(F.col(f"_{f.name}").isNotNull() & F.col(f.name).isNull(), f"{f.name} is no {f.dataType.simpleString()}")
    reason = reason.when(F.col(key).isNull(), f"{key} is null").otherwise(rule)
    return rows.select("file", "text", *schema.names, reason.alias("reason"))


def _land(spark: SparkSession, path: str, schema: T.StructType, rule: Column, target: str) -> DataFrame:
    """Parse the files below ``path`` into ``target``; returns the valid rows."""
    lines = read_lines(spark, path, schema.names)
    # one small row per file, stored so that Spark knows its size when it joins the lines
    column_orders(lines).write.parquet(f"{target}/orders")
    rows = parse_lines(lines, spark.read.parquet(f"{target}/orders"), schema, rule)
    valid = F.col("reason").isNull()
    rows.select(F.when(~valid, F.col("text")).alias("text"), "file", *schema.names, "reason", valid.alias("valid")).write.parquet(f"{target}/lines")
    stored = spark.read.schema(T.StructType([*schema, T.StructField("valid", T.BooleanType())])).parquet(f"{target}/lines")
    return stored.where("valid").drop("valid")


def ingest_delivery(spark: SparkSession, clicks_path: str, scoring_path: str) -> str:
    """Land the delivered labelled clicks and clicks to score; returns the run's folder."""
    base = work_dir(spark, "ingest", "delivery", input_fingerprint(spark, [clicks_path, scoring_path]))
    done = committed_attempt(spark, base, "clean/_SUCCESS")
    if done:
        return done
    target = f"{base}/{new_attempt_name()}"
    train = once_per_click(_land(spark, clicks_path, CLICK_LOG_SCHEMA, click_row_problem(), f"{target}/click_log"))
    test = _land(spark, scoring_path, SCORING_LOG_SCHEMA, scoring_row_problem(), f"{target}/scoring_log")
    train = train.withColumnRenamed("click_seq", "click_id").withColumn("split", F.lit("train"))
    both = train.unionByName(test.withColumn("split", F.lit("test")), allowMissingColumns=True)
    both.select(DELIVERED_COLUMNS).write.parquet(f"{target}/clean")
    return target


def delivered_clicks(spark: SparkSession, run: str) -> DataFrame:
    """The clean click table of a run: one row per valid click, ``split`` telling the logs apart."""
    return spark.read.parquet(f"{run}/clean").select(DELIVERED_COLUMNS)


def delivery_quarantine(spark: SparkSession, run: str) -> DataFrame:
    """(log, file, text, reason) of every line that was set aside."""
    schema = "file string, text string, reason string, valid boolean"
    logs = [spark.read.schema(schema).parquet(f"{run}/{log}/lines").withColumn("log", F.lit(log)) for log in ("click_log", "scoring_log")]
    return logs[0].unionByName(logs[1]).where("NOT valid").select("log", "file", "text", "reason")
