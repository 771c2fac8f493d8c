"""The band summary as it stood after each day, kept up to date as new days arrive.

Three tables lie below one folder, each split by day:

* ``events``: what each day published last about each event, typed and scored;
* ``changes``: how the day changes the observations of each country. An event that is published again
  takes its old observations out (counted -1) and puts the new ones in;
* ``summary``: the band summary after the day.

A newly arrived day reads the day's lines, the earlier publications of its events, and the changes so far,
never old lines. Sums of counts are exact, so values that are taken out leave nothing behind, not even a new
extreme tone. If a day comes again or late, it and all later days are worked out anew. Each refresh writes to
folders of its own run, and the newest run of a day counts. One refresh runs at a time.
"""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.bands import BAND_FRACTION, BAND_RULES, BANDS
from ..operators.joins import join_checked, materialize
from ..operators.news import first_date
from ..operators.observations import fan_out, project_events, with_impact
from ..operators.store import store_candidates
from ..operators.validation import shape_ok, tone_ok
from ..sources.events import with_fields

EVENTS = "run int, day date, event_id bigint, date_added bigint, line string, valid boolean, tone double, impact double, actor1_cc string, actor2_cc string, action_cc string"
CHANGES = "run int, day date, country string, tone double, impact double, n bigint"
SUMMARY = "run int, day date, band string, country string, n bigint, tone double, impact double"
MEASURES = ["tone", "impact", "actor1_cc", "actor2_cc", "action_cc"]


def read_newest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table's rows of the newest run of each day; empty before the first run."""
    try:
        rows = spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    newest = spark.createDataFrame(rows.groupBy("day").agg(F.max("run").alias("run")).collect(), "day date, run int")  # a row for each day
    return rows.join(F.broadcast(newest), ["day", "run"], "left_semi")


def append(rows: DataFrame, path: str, run: int) -> None:
    (rows.withColumn("run", F.lit(run)).repartition("day", F.pmod(F.monotonically_increasing_id(), F.lit(8)))
     .write.mode("append").partitionBy("run", "day").parquet(path))


def day_publications(lines: DataFrame) -> DataFrame:
    """What each day published last about each event: (``day``, ``event_id``, ``date_added``, ``line``); lines without a real date are left out."""
    dated = store_candidates(lines.select("line")).filter("eligible").withColumn("day", first_date(F.col("date_added").cast("string")))
    return latest_of_day(dated.filter("day is not null"))


def latest_of_day(rows: DataFrame) -> DataFrame:
    best = F.max(F.struct("date_added", "line")).alias("best")
    return rows.groupBy("day", "event_id").agg(best).select("day", "event_id", "best.*")


def scored(publications: DataFrame) -> DataFrame:
    """Adds ``valid`` and the ``MEASURES``, null for publications that may not be scored. Rows stay where they are."""
    valid = F.coalesce(shape_ok() & tone_ok(), F.lit(False)).alias("valid")
    events = with_impact(project_events(with_fields(publications), [*publications.columns, valid]))
    return events.select(*publications.columns, "valid", *[F.when(F.col("valid"), F.col(c)).alias(c) for c in MEASURES])


def changes_from(events: DataFrame, first: datetime.date) -> DataFrame:
    """How each day from ``first`` on changes the number of equal observations (``country``, ``tone``, ``impact``)."""
    touched = events.filter(F.col("day") >= F.lit(first)).select("event_id").distinct()
    versions = events.select("event_id", "day", "valid", *MEASURES).join(touched, "event_id", "left_semi")
    before = F.lag(F.struct("valid", *MEASURES)).over(Window.partitionBy("event_id").orderBy("day")).alias("before")
    versions = versions.select("*", before).filter(F.col("day") >= F.lit(first))
    new = versions.select("day", F.lit(1).alias("sign"), "valid", *MEASURES)
    old = versions.select("day", F.lit(-1).alias("sign"), "before.*").filter("valid is not null")
    return (fan_out(new.union(old).filter("valid"), ["day", "sign"], ["tone", "impact"]).groupBy("day", "country", "tone", "impact")
            .agg(F.sum("sign").alias("n")).filter("n != 0"))


def summaries_from(changes: DataFrame, days: list[datetime.date]) -> DataFrame:
    """The band summary after each of ``days``, of all changes up to then. All changes up to the first day are added up once.

    Equal observations are stored once, with the steps of their number. The days on which they
    count are rows only within a task, which adds them up per day and country.
    """
    start = F.greatest("day", F.lit(days[0]))
    counts = changes.groupBy("country", "tone", "impact", start.alias("start")).agg(F.sum("n").alias("n")).filter("n != 0")
    steps = F.array_sort(F.collect_list(F.struct("start", "n"))).alias("steps")
    counts = materialize(counts.groupBy("country", "tone", "impact").agg(steps), "counts")
    shown = F.filter(F.lit(days), lambda day: day >= F.col("steps")[0]["start"])
    so_far = F.aggregate("steps", F.lit(0).cast("bigint"), lambda n, step: n + F.when(step["start"] <= F.col("day"), step["n"]).otherwise(0))
    number = F.when(F.size("steps") == 1, F.col("steps")[0]["n"]).otherwise(so_far)
    live = counts.select("*", F.explode(shown).alias("day")).select("day", "country", "tone", "impact", number.alias("n")).filter("n > 0")
    ranges = live.groupBy("day", "country").agg(F.min("tone").alias("lo"), F.max("tone").alias("hi"))
    margin = (F.col("hi") - F.col("lo")) * BAND_FRACTION
    cut = join_checked(live, ranges.select("day", "country", (F.col("lo") + margin).alias("low_cut"), (F.col("hi") - margin).alias("high_cut")), ["day", "country"])
    sums = []
    for band in BANDS:
        inside = BAND_RULES[band]()
        sums.append(F.struct(F.lit(band).alias("band"), F.coalesce(F.sum(F.when(inside, F.col("n"))), F.lit(0)).alias("n"),
                             *[F.coalesce(F.sum(F.when(inside, F.col(c) * F.col("n"))), F.lit(0.0)).alias(c) for c in ("tone", "impact")]))
    rows = cut.groupBy("day", "country").agg(F.array(*sums).alias("bands")).select("day", "country", F.inline("bands"))
    each = F.greatest(F.col("n"), F.lit(1))
    return rows.select("day", "band", "country", "n", (F.col("tone") / each).alias("tone"), (F.col("impact") / each).alias("impact"))


def refresh_mood(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Bring the tables below ``root`` up to date with newly arrived ``lines`` and return the summary of every day."""
    paths = {name: f"{root.rstrip('/')}/{name}" for name in ("events", "changes", "summary")}
    arrived = materialize(day_publications(lines), "publications")
    new_days = sorted(r.day for r in arrived.select("day").distinct().collect())
    if new_days:
        stored = read_newest(spark, paths["events"], EVENTS)
        run = 1 + (stored.agg(F.max("run")).first()[0] or 0)
        same_days = stored.filter(F.col("day").isin(new_days)).select(*arrived.columns)
        if not same_days.isEmpty():
            arrived = materialize(latest_of_day(same_days.unionByName(arrived)), "publications")
        append(scored(arrived), paths["events"], run)
        events = read_newest(spark, paths["events"], EVENTS)
        days = sorted(r.day for r in events.filter(F.col("day") >= F.lit(new_days[0])).select("day").distinct().collect())
        # a day without changes gets a row that changes nothing, so that its newest run is known
        nothing = spark.createDataFrame([(day, None, None, None, 0) for day in days], "day date, country string, tone double, impact double, n bigint")
        append(changes_from(events, new_days[0]).unionByName(nothing), paths["changes"], run)
        changes = read_newest(spark, paths["changes"], CHANGES).filter("country is not null")
        append(summaries_from(changes, days), paths["summary"], run)
    return read_newest(spark, paths["summary"], SUMMARY).drop("run")
