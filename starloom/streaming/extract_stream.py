"""Restartable stream of arriving extract files into staging.

The landing folder receives the lines of each extract file as it arrives
(file_name, line_no, line bytes).  Each micro-batch parses its files exactly
as the batch loaders do, appends the loaded rows to staging and the failing
lines to the quarantine, and records per-batch check counts.  The stream's
checkpoint remembers which files were read and, as keyed state, which lines were
loaded, so a batch looks up its own lines alone however many came before.  The
batch log makes a replayed batch a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.extract_files import LOADED_COLUMNS, loaded_rows, parse_lines, rejected_lines
from starloom.sources.tables import STAGING_FIELDS
from starloom.streaming.batches import BatchLog, state_on_disk

EXTRACT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.BinaryType()),
    ]
)
STAGED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(n, t) for n, t in STAGING_FIELDS]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line_text", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
CHECKS_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("findings", T.LongType()),
    ]
)


def _batch_checks(staged: DataFrame, rejected: DataFrame) -> DataFrame:
    """Quality counts of one batch: rejected lines and business-rule findings among loaded rows."""
    counts = staged.agg(
        F.count_if(F.to_date("ship_date") < F.col("order_date")).alias("ship_before_order"),
        F.count_if(F.col("quantity") <= 0).alias("non_positive_qty"),
        F.count_if((F.col("discount") < 0) | (F.col("discount") > 1)).alias("discount_out_of_range"),
    )
    rows = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("findings"))
                    for n in ("ship_before_order", "non_positive_qty", "discount_out_of_range")
                ]
            )
        )
    )
    quarantined = rejected.agg(F.count(F.lit(1)).alias("findings")).select(
        F.lit("quarantined_lines").alias("check_name"), "findings"
    )
    return rows.unionByName(quarantined)


def extract_batch_writer(spark: SparkSession, root: str):
    log = BatchLog(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        parsed = parse_lines(batch)
        paths = {t: log.new_path(t, batch_id) for t in ("staging", "quarantine", "checks")}
        parsed.persist()
        try:
            loaded_rows(parsed).write.parquet(paths["staging"])
            rejected_lines(parsed).write.parquet(paths["quarantine"])
            staged = spark.read.parquet(paths["staging"])
            rejected = spark.read.parquet(paths["quarantine"])
            _batch_checks(staged, rejected).withColumn("batch_id", F.lit(batch_id)).write.parquet(paths["checks"])
        finally:
            parsed.unpersist()
        log.commit(batch_id, paths)

    return handle


def run_extract_stream(spark: SparkSession, landing: str, root: str, files_per_batch: int = 16) -> DataFrame:
    """Load every file in ``landing`` not yet loaded, then return all staged rows.

    Runs as an ``availableNow`` stream, so it processes what has arrived and
    stops; running it again later picks up only new files.
    """
    stream = (
        spark.readStream.schema(EXTRACT_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    # A file may arrive in parts over several batches, so loaded lines are known by name and number.
    stream = stream.dropDuplicates(["file_name", "line_no"])
    with state_on_disk(spark):
        query = (
            stream.writeStream.foreachBatch(extract_batch_writer(spark, root))
            .option("checkpointLocation", f"{root}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    return staged_rows(spark, root)


def staged_rows(spark: SparkSession, root: str) -> DataFrame:
    return BatchLog(spark, root).read("staging", STAGED_SCHEMA).select(*LOADED_COLUMNS)


def quarantined_rows(spark: SparkSession, root: str) -> DataFrame:
    return BatchLog(spark, root).read("quarantine", QUARANTINE_SCHEMA)


def batch_checks(spark: SparkSession, root: str) -> DataFrame:
    return BatchLog(spark, root).read("checks", CHECKS_SCHEMA.add("batch_id", T.LongType()))
