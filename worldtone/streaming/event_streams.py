"""Streams over arriving event-line files: tone ranges and the band summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ..operators.bands import band_means_from_counts, cutoffs, tone_ranges
from ..operators.joins import join_checked, materialize
from ..operators.observations import observations
from .common import EVENT_LINES_SCHEMA, snapshot_path


def read_event_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """Event-line files arriving in ``source_dir`` as a stream of (file, line_no, line)."""
    reader = spark.readStream.schema(EVENT_LINES_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir).select("file", "line_no", "line")


def start_tone_range_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Per-country lo, hi and n kept in the state store; each batch writes the full table.

    The aggregate state (three numbers per country) is checkpointed with the source
    offsets, so a replayed batch recomputes the same table and overwrites its own
    snapshot folder.
    """
    obs = observations(read_event_stream(spark, source_dir, max_files_per_trigger), with_scores=False)
    ranges = tone_ranges(obs)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(snapshot_path(output_dir, batch_id))

    writer = (ranges.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


#: Tones lie between -100 and 100; what lies outside shares the outermost bins.
LOWEST_BIN, HIGHEST_BIN = -101, 100
ROWS_SCHEMA = "country string, tone double, n bigint, tone_sum double, impact_sum double, bin int"
BINS_SCHEMA = "country string, bin int, n bigint, tone_sum double, impact_sum double, lo double, hi double"


def tone_bin(tone: str = "tone") -> F.Column:
    """Whole tone points, so that lower bins hold lower tones."""
    return F.floor(F.least(F.greatest(F.col(tone), F.lit(float(LOWEST_BIN))), F.lit(float(HIGHEST_BIN)))).cast("int")


def summary_from_bins(bins: DataFrame, rows: DataFrame) -> DataFrame:
    """The band summary from sums per (country, bin) and, for the bins in which a cut-off lies, exact ``rows``.

    All tones of any other bin lie in the same bands, so its sums count as one row.
    """
    ranges = materialize(bins.groupBy("country").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")), "ranges")
    cuts = cutoffs(ranges).select("country", "low_cut", "high_cut")
    split = (F.col("lo") < F.col("hi")) & (F.col("low_cut").between(F.col("lo"), F.col("hi")) | F.col("high_cut").between(F.col("lo"), F.col("hi")))
    judged = materialize(join_checked(bins, cuts, ["country"], materialized=True).withColumn("split", split).drop("low_cut", "high_cut"), "bins")
    needed = materialize(judged.filter("split").select("country", "bin"), "split_bins")
    numbers = [row["bin"] for row in needed.select("bin").distinct().collect()]  # at most one per bin number
    exact = join_checked(rows.filter(F.col("bin").isin(numbers)), needed, ["country", "bin"], "left_semi", materialized=True)
    columns = ["country", "tone", "n", "tone_sum", "impact_sum"]
    whole = judged.filter(~F.col("split")).withColumn("tone", F.col("lo"))
    return band_means_from_counts(whole.select(*columns).unionByName(exact.select(*columns)), ranges=ranges)


def start_country_mood_stream(spark: SparkSession, source_dir: str, store_dir: str, output_dir: str,
                              checkpoint_dir: str, max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Keep the band summary current as lines arrive.

    A new extreme tone moves a country's cut-offs and can move earlier rows between
    bands, so the summary cannot live in fixed-size state alone. Each batch writes its own
    observations, compacted per (country, tone) and sorted by tone bin, and a new table of sums
    per country and bin, which stays small. Of earlier observations it reads only the bins in
    which a cut-off lies. All folders are named ``batch_id=N`` and overwritten on replay.
    """
    obs = observations(read_event_stream(spark, source_dir, max_files_per_trigger))
    rows_dir, bins_dir = f"{store_dir.rstrip('/')}/rows", f"{store_dir.rstrip('/')}/bins"

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        (batch.groupBy("country", "tone")
         .agg(F.count(F.lit(1)).alias("n"), F.sum("tone").alias("tone_sum"), F.sum("impact").alias("impact_sum"))
         .withColumn("bin", tone_bin()).repartitionByRange("bin", "country").sortWithinPartitions("bin", "country")
         .write.mode("overwrite").parquet(snapshot_path(rows_dir, batch_id)))
        new = session.read.schema(ROWS_SCHEMA).parquet(snapshot_path(rows_dir, batch_id)).withColumns({"lo": F.col("tone"), "hi": F.col("tone")}).drop("tone")
        previous = _snapshot_before(session, bins_dir, batch_id)
        bins = (new if previous is None else previous.unionByName(new)).groupBy("country", "bin").agg(
            *[F.sum(c).alias(c) for c in ("n", "tone_sum", "impact_sum")], F.min("lo").alias("lo"), F.max("hi").alias("hi"))
        bins.write.mode("overwrite").parquet(snapshot_path(bins_dir, batch_id))
        summary = summary_from_bins(session.read.schema(BINS_SCHEMA).parquet(snapshot_path(bins_dir, batch_id)),
                                    session.read.schema(ROWS_SCHEMA).parquet(rows_dir).filter(F.col("batch_id") <= batch_id))
        summary.write.mode("overwrite").parquet(snapshot_path(output_dir, batch_id))

    writer = (obs.select("country", "tone", "impact").writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _snapshot_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The newest table of bins written by an earlier batch, if any. Older ones are only searched if the last one is missing."""
    try:
        return spark.read.schema(BINS_SCHEMA).parquet(snapshot_path(root, batch_id - 1))
    except AnalysisException:
        pass
    try:
        snaps = spark.read.parquet(root)
    except AnalysisException:
        return None
    earlier = snaps.filter(F.col("batch_id") < batch_id)
    last = earlier.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    return earlier.filter(F.col("batch_id") == last).drop("batch_id")
