"""Route a stream of question requests by intent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmill.functions.dates import utc_day, utc_hour
from spendmill.operators.merging import KeyedTable
from spendmill.operators.questions import with_intent
from spendmill.streaming.runner import process_available_batches

STATUSES = ("matched", "unmatched", "missing")

_HOURLY_SCHEMA = "date date, hour_start timestamp, requests bigint, matched bigint, unmatched bigint, missing bigint"


def route_questions(requests: DataFrame, state_dir: str) -> DataFrame:
    """Write each request exactly once to `<state_dir>/routed/status=<status>`, and return the counts per UTC hour.

    A second stream computes the counts from the routed files, so the two stay consistent and no request body is parsed
    twice. There is no watermark: state grows by one row per hour, regardless of request volume.
    """
    spark = requests.sparkSession
    routed_path = f"{state_dir}/routed"
    classified = with_intent(requests)
    writer = classified.writeStream.option(
        "checkpointLocation", f"{state_dir}/routing_checkpoint"
    )
    writer.partitionBy("status").trigger(availableNow=True).start(
        routed_path, "parquet"
    ).awaitTermination()

    counts = (
        spark.readStream.schema(classified.schema)
        .parquet(routed_path)
        .groupBy(utc_hour("asked_at").alias("hour_start"))
        .agg(
            F.count("*").alias("requests"),
            *[F.count_if(F.col("status") == name).alias(name) for name in STATUSES],
        )
    )
    hourly = KeyedTable(
        spark, f"{state_dir}/hourly", _HOURLY_SCHEMA, ["date", "hour_start"]
    )

    def upsert_hourly_counts(updates_df: DataFrame, _: int) -> None:
        hourly.upsert(updates_df.withColumn("date", utc_day("hour_start")))

    process_available_batches(
        counts, upsert_hourly_counts, f"{state_dir}/counting_checkpoint", "update"
    )
    match_rate = F.try_divide("matched", F.col("matched") + F.col("unmatched"))
    return hourly.read().drop("date").withColumn("match_rate", match_rate)
