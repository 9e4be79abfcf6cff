"""Live score of every innings, updated as the scoring feed sends deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.rows import distinct_rows
from crease.sources.raw import read_parquet_table
from crease.streaming.feeds import (
    epoch_writer,
    latest_per_key,
    parquet_stream,
    run_folders,
    run_to_completion,
    without_resends,
)

_KEYS = ["match_id", "innings"]


def score_innings(deliveries: DataFrame) -> DataFrame:
    """Per (match_id, innings): runs with extras, wickets, deliveries and the latest record time.

    Works on a stream or a table without resent rows. There is deliberately no watermark:
    late rows count whatever their delay. The state has one row per innings.
    """
    wicket = F.col("wicket_type").isNotNull() & ~F.col("wicket_type").isin("", "retired hurt")
    return (
        deliveries.filter(F.col("match_id").isNotNull())
        .groupBy(*_KEYS)
        .agg(
            F.sum(F.col("runs_off_bat") + F.col("extras")).cast("bigint").alias("runs"),
            F.count_if(wicket).alias("wickets"),
            F.count(F.lit(1)).alias("balls"),
            F.max("recorded_at").alias("last_recorded_at"),
        )
    )


def innings_scoreboard(deliveries: DataFrame) -> DataFrame:
    """The score of every innings of a table of deliveries, in which an identical resend counts once."""
    return score_innings(distinct_rows(deliveries))


def start_scoreboard(deliveries_stream: DataFrame, out: str, checkpoint: str) -> None:
    """Run the scoreboard over everything available; each epoch's changed innings go to ``out``."""
    scores = score_innings(without_resends(deliveries_stream, checkpoint))
    writer = scores.writeStream.outputMode("update").foreachBatch(epoch_writer(out))
    run_to_completion(writer, checkpoint)


def read_scoreboard(spark: SparkSession, out: str) -> DataFrame:
    """The current scoreboard: the latest update of every innings."""
    return latest_per_key(spark.read.parquet(out), _KEYS)


def run_live_innings_scoreboard(spark: SparkSession, root: str) -> DataFrame:
    out, checkpoint = run_folders(spark, "scoreboard")
    source = f"{root.rstrip('/')}/deliveries_raw.parquet"
    start_scoreboard(parquet_stream(spark, source), out, checkpoint)
    return read_scoreboard(spark, out)


LIVE_INNINGS_SCOREBOARD_SQL = """
SELECT match_id, innings, CAST(sum(runs_off_bat + extras) AS BIGINT) AS runs,
       count(*) FILTER (WHERE wicket_type IS NOT NULL AND wicket_type NOT IN ('', 'retired hurt')) AS wickets,
       count(*) AS balls, max(recorded_at) AS last_recorded_at
FROM (SELECT DISTINCT * FROM deliveries_raw WHERE match_id IS NOT NULL)
GROUP BY match_id, innings
"""


def batch_scoreboard(spark: SparkSession, root: str) -> DataFrame:
    """The same scoreboard computed from the whole table at once."""
    return innings_scoreboard(read_parquet_table(spark, root, "deliveries_raw"))
