"""Audit landed CSV files before they are loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, size, transform, when

from quayside.datasets import PRICE_COLUMNS
from quayside.functions.text import digest
from quayside.operators.groups import spread
from quayside.operators.joins import materialize_and_join
from quayside.sources.csv_files import classify_header, raw_fields, split_records
from quayside.sources.scratch import materialize
from quayside.sources.tables import read_table


def audit_files(csv_files: DataFrame) -> DataFrame:
    """Return one audit row per file. Content is read once, and only its digest is shuffled."""
    text = col("csv_text")
    field_counts = col("widths")
    file_stats = materialize(
        csv_files.withColumn(
            "widths", transform(split_records(text), lambda r: size(raw_fields(r)))
        ).select(
            "file_id",
            classify_header(text, PRICE_COLUMNS).alias("verdict"),
            greatest(size(field_counts) - 1, lit(0)).cast("bigint").alias("n_records"),
            size(F.filter(field_counts, lambda n: n != field_counts[0]))
            .cast("bigint")
            .alias("n_ragged"),
            digest(text).alias("content"),
        )
    )
    duplicates = (
        file_stats.filter(col("verdict") != "EMPTY")
        .groupBy("content")
        .agg(F.min("file_id").alias("original"), count("*").alias("deliveries"))
        .filter(col("deliveries") > 1)
    )
    copy_of = when(col("original") < col("file_id"), col("original")).alias("copy_of")
    return materialize_and_join(file_stats, duplicates, ["content"]).select(
        "file_id", "verdict", "n_records", "n_ragged", copy_of
    )


def price_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landed file for header drift, inconsistent field counts and duplicate delivery."""
    return audit_files(spread(read_table(spark, data_dir, "price_files")))
