"""Every job run over a folder of Parquet tables, one function per result.

Each function takes a session and the folder holding the raw tables as
``<name>.parquet``: ``event_lines`` (file, line_no, line), ``event_archives``
(path, modification_time, length, content), ``feed_manifest`` (line_no, line),
``places`` (gazetteer), ``country_codes`` (alpha2, alpha3), ``country_shapes``
(feature_no, feature) and ``indicator_rows`` (state, unemployment). Results that
exist only as written files are written to a fresh folder under the session's
checkpoint folder and read back, so the returned rows are what a reader sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import bands, buckets, containment, fair_mood, geocode, hotspots, influence, layers, manifest, members, news, responses, shifts, tiles, validation
from .operators.partitioning import spread
from .operators.observations import (event_projection, observations, scored_events,
                                     with_mention_weight)
from .operators.joins import materialize
from .operators.sampling import sample_lines
from .plans import country_mood as mood
from .plans import event_store, ingest, maps, mood_refresh, quality, tone_percentiles
from .session import work_dir
from .sinks.csv import read_bucket_csv, write_bucket_csv
from .sinks.geojson import read_complete_layers, read_layer_summary, write_layers
from .sinks.text import write_summary_text, write_url_list
from .sources import archives as arch
from .sources.events import tsv_scan
from .sources.summary import read_summary_lines, read_summary_text
from .sources.text_lines import numbered_lines

OBS_KEYS = ["file", "line_no", "role", "country"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched event lines (file, line_no, line), spread over the cores when stored narrowly."""
    return spread(table(spark, folder, "event_lines").select("file", "line_no", "line"))


def feed_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The feed manifest as numbered lines."""
    return table(spark, folder, "feed_manifest").select("line_no", "line")


def event_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ZIP archives (path, content)."""
    return spread(table(spark, folder, "event_archives").select("path", "content"))


def places(spark: SparkSession, folder: str) -> DataFrame:
    """The gazetteer: place_id, lat, lon, country_code."""
    return table(spark, folder, "places")


def country_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The ISO alpha-2 to alpha-3 code map."""
    return table(spark, folder, "country_codes").select("alpha2", "alpha3")


def shape_features(spark: SparkSession, folder: str) -> DataFrame:
    """Country shapes: id, name, iso_a3 and geometry text."""
    return layers.parse_features(table(spark, folder, "country_shapes"))


def summary(spark: SparkSession, folder: str) -> DataFrame:
    """The band summary of the folder's event lines, written once: maps read its few hundred rows several times."""
    return materialize(mood.country_mood(event_lines(spark, folder)), "summary")


# ---- event lines: validation, scoring, bands -------------------------------------

def country_mood(spark: SparkSession, folder: str) -> DataFrame:
    """Per band and country: n, mean tone and mean impact."""
    return mood.country_mood(event_lines(spark, folder))


def band_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean tone and impact per band and country (the band summary)."""
    return mood.country_mood(event_lines(spark, folder))


def sampled_country_mood(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    """The band summary of a reproducible 10% sample of the lines, for quick previews."""
    lines = table(spark, folder, "event_lines").select("file", "line_no", "line")
    return mood.country_mood(spread(sample_lines(lines, fraction)))


def country_tone_range(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest tone and observation count per country."""
    obs = observations(event_lines(spark, folder), with_scores=False)
    return bands.tone_ranges(obs).select("country", "lo", "hi", "n")


def tone_range_window(spark: SparkSession, folder: str) -> DataFrame:
    """Every observation with its country's tone range and both band cut-offs."""
    obs = observations(event_lines(spark, folder), with_scores=False)
    return bands.with_cutoffs(obs).select(*OBS_KEYS, "tone", "lo", "hi", "low_cut", "high_cut")


def _band(spark: SparkSession, folder: str, band: str) -> DataFrame:
    obs = observations(event_lines(spark, folder), with_scores=False)
    return bands.band_rows(obs, band).select(*OBS_KEYS, "tone")


def band_best(spark: SparkSession, folder: str) -> DataFrame:
    """Observations in their country's top 5% of its tone range."""
    return _band(spark, folder, bands.BEST)


def band_worst(spark: SparkSession, folder: str) -> DataFrame:
    """Observations in their country's bottom 5% of its tone range."""
    return _band(spark, folder, bands.WORST)


def band_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Observations in their country's middle 90% of its tone range (the avg band)."""
    return _band(spark, folder, bands.MIDDLE)


def country_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid event's tone and impact once per actor1/actor2/action country."""
    return observations(event_lines(spark, folder)).select(*OBS_KEYS, "tone", "impact")


def country_observation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's distinct (tone, impact) observations with their multiplicity."""
    return bands.observation_counts(observations(event_lines(spark, folder)))


def event_projection_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed scoring measures and country codes of the valid records."""
    return event_projection(event_lines(spark, folder))


def valid_event_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Records with 64 fields (trailing empties aside) and all scoring fields present."""
    return validation.shape_filter(event_lines(spark, folder)).select("file", "line_no")


def impact_score(spark: SparkSession, folder: str) -> DataFrame:
    """Impact score of every valid record."""
    return scored_events(event_lines(spark, folder)).select("file", "line_no", "impact")


def mention_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Mention weight (mentions per article to a power of sources) of every valid record."""
    ev = with_mention_weight(event_projection(event_lines(spark, folder)))
    return ev.select("file", "line_no", "weight")


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Number of event lines per validation outcome."""
    return validation.validation_report(event_lines(spark, folder))


def event_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the clean/quarantine job and returns the quarantine as written."""
    out = work_dir(spark, "quarantine")
    paths = quality.run_quarantine(spark, f"{folder.rstrip('/')}/event_lines.parquet", out)
    return spark.read.parquet(paths["quarantine"]).select("file", "line_no", "reason", "line")


def event_tsv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every event line split on tabs, empty fields kept."""
    return tsv_scan(event_lines(spark, folder))


def enriched_events_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upserts every event line into a new event store and returns the snapshot."""
    root = work_dir(spark, "event-store")
    return event_store.merge_into_store(spark, event_lines(spark, folder), f"{root}/store",
                                        f"{root}/quarantine")


# ---- news: every event once, in its latest publication ------------------------------

def country_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """The ten events of greatest impact in each band of each country, with their source."""
    return news.country_headlines(event_lines(spark, folder))


def country_relations(spark: SparkSession, folder: str) -> DataFrame:
    """How countries act towards each other: events, hostile events, conflict score and tone per ordered pair."""
    return news.country_relations(event_lines(spark, folder))


def mood_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's mean tone per day, of the last seven days and of the seven before."""
    return news.mood_trend(event_lines(spark, folder))


def top_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The ten sources with most events about each country."""
    return news.top_sources(event_lines(spark, folder))


def tone_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Number, tone and impact of the events in each map tile, from the whole world to regions."""
    return tiles.tone_tiles(event_lines(spark, folder))


def news_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Areas of densely packed events, whatever borders they cross."""
    return hotspots.news_hotspots(event_lines(spark, folder))


def fair_country_mood(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's mean tone, and its tone once outlets and kinds of event are allowed for."""
    return fair_mood.fair_country_mood(event_lines(spark, folder))


def actor_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Actors ranked by how much other influential actors turn to them."""
    return influence.actor_influence(event_lines(spark, folder))


def mood_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's history cut into periods of steady tone."""
    return shifts.mood_shifts(event_lines(spark, folder))


def conflict_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every hostile act between countries with the other side's first answer within a week."""
    return responses.conflict_responses(event_lines(spark, folder))


def country_mood_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Brings a new summary store up to date with all event lines; returns the band summary after each day."""
    return mood_refresh.refresh_mood(spark, event_lines(spark, folder), work_dir(spark, "daily-mood"))


def tone_percentile_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Stores a tone sketch per country and day; returns the percentiles of each week from the stored sketches."""
    return tone_percentiles.weekly_percentiles(tone_percentiles.run_daily_sketches(spark, event_lines(spark, folder), work_dir(spark, "sketches")))


def place_mood(spark: SparkSession, folder: str) -> DataFrame:
    """Mean tone and impact of the events nearest to each gazetteer place."""
    return news.place_mood(event_lines(spark, folder), places(spark, folder))


# ---- geocoding ---------------------------------------------------------------------

def coordinate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The three (lat, lon) locations of every record with at least 61 fields."""
    return geocode.coordinate_pairs(event_lines(spark, folder))


def approx_distinct_points(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct (lat, lon) per role, to size the geocoding join."""
    pairs = geocode.coordinate_pairs(event_lines(spark, folder))
    usable = pairs.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return usable.groupBy("role").agg(
        F.approx_count_distinct(F.struct("lat", "lon"), rsd).cast("bigint").alias("points"))


def nearest_country(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest gazetteer place and its country for every distinct event coordinate."""
    return geocode.nearest_country(event_lines(spark, folder), places(spark, folder))


def country_by_shape(spark: SparkSession, folder: str) -> DataFrame:
    """The country whose shape contains each distinct event coordinate; none at sea."""
    return containment.country_by_shape(event_lines(spark, folder), table(spark, folder, "country_shapes").select("feature_no", "feature"))


def enrich_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The three country codes of every record recomputed from its coordinates."""
    return geocode.enrich_countries(event_lines(spark, folder), places(spark, folder))


def geocode_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How often each stored action code disagrees with the nearest place."""
    return geocode.geocode_audit(event_lines(spark, folder), places(spark, folder))


# ---- buckets and map layers -------------------------------------------------------

def bucket_absolute(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's mean band tone in one of four fixed tone buckets."""
    return buckets.bucket_absolute(summary(spark, folder)).select("band", "country", "tone", "bucket")


def bucket_country_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Mean impact summed per band, absolute bucket and country."""
    return buckets.bucket_country_sum(summary(spark, folder)).select("band", "bucket", "country", "value")


def iso_alpha3_join(spark: SparkSession, folder: str) -> DataFrame:
    """Alpha-3 code of each summary row, null where the code has none (the report)."""
    return layers.iso_alpha3(summary(spark, folder), country_codes(spark, folder)).select(
        "band", "country", "alpha3")


def relative_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Five equally spaced tone edges over each band's mapped countries."""
    mapped = layers.mapped_summary(summary(spark, folder), country_codes(spark, folder))
    return buckets.relative_edges(mapped)


def bucket_relative(spark: SparkSession, folder: str) -> DataFrame:
    """Each mapped country in one of four buckets spanning its band's tone range."""
    b = maps.relative_buckets(summary(spark, folder), country_codes(spark, folder))
    return b.select("band", "alpha3", "tone", "bucket")


def color_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Six colour stops over the mean impacts of each band's relative bucket."""
    b = maps.relative_buckets(summary(spark, folder), country_codes(spark, folder))
    return buckets.color_stops(b)


def feature_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Shapes of the countries mapped in the avg band."""
    avg = summary(spark, folder).filter(F.col("band") == bands.MIDDLE)
    mapped = layers.mapped_summary(avg, country_codes(spark, folder))
    return layers.feature_semi_join(shape_features(spark, folder), mapped).select("feature_no", "id")


def unparsable_features(spark: SparkSession, folder: str) -> DataFrame:
    """Country shapes that are not valid JSON as stored, and whether plain numbers repair them."""
    return layers.unparsable_features(table(spark, folder, "country_shapes").select("feature_no", "feature"))


def layer_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each mapped country's band value bound to its shape geometry."""
    return maps.layer_join(summary(spark, folder), country_codes(spark, folder),
                           shape_features(spark, folder))


def absolute_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute-bucket map layer rows with legend, palette and geometry."""
    return maps.absolute_layers(summary(spark, folder), country_codes(spark, folder),
                                shape_features(spark, folder))


def relative_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Relative-bucket map layer rows with colour stops, legend, palette and geometry."""
    return maps.relative_layers(summary(spark, folder), country_codes(spark, folder),
                                shape_features(spark, folder))


def relative_layers_with_max(spark: SparkSession, folder: str) -> DataFrame:
    """Relative layers where each band's highest-tone country stays in the top bucket."""
    return maps.relative_layers(summary(spark, folder), country_codes(spark, folder),
                                shape_features(spark, folder), include_max=True)


def threshold_split(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator rows split into layer 1 (above 1) and layer 2 (at or below 1)."""
    ind = table(spark, folder, "indicator_rows").select("state", "unemployment")
    return buckets.threshold_split(ind).select("state", "unemployment", "layer")


def indicator_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator layers bound to the shapes whose id equals the state code."""
    ind = table(spark, folder, "indicator_rows").select("state", "unemployment")
    return maps.indicator_layers(ind, shape_features(spark, folder))


def indicator_map(spark: SparkSession, folder: str) -> DataFrame:
    """Writes a world map of the indicator, shapes matched by ISO_A3; returns the rows of its layer."""
    shapes = table(spark, folder, "country_shapes").select("feature_no", "feature")
    rows = materialize(maps.indicator_map(table(spark, folder, "indicator_rows"), shapes), "indicator-map")
    maps.write_indicator_map(rows, work_dir(spark, "indicator-layer"))
    return rows.drop("id", "feature")


# ---- sinks, read back --------------------------------------------------------------

def summary_text_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the band summary as tuple text per band; returns (band, line) as read back."""
    out = work_dir(spark, "summary-text")
    staged = work_dir(spark, "summary")
    summary(spark, folder).write.parquet(staged)
    write_summary_text(spark.read.parquet(staged), out)
    return read_summary_lines(spark, out)


def summary_text_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the band summary as tuple text, then parses it back into typed rows."""
    out = work_dir(spark, "summary-text")
    staged = work_dir(spark, "summary")
    summary(spark, folder).write.parquet(staged)
    write_summary_text(spark.read.parquet(staged), out)
    return read_summary_text(spark, out)


def bucket_csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the CODE_COUNTRY,VAL files per band and bucket; returns the rows read back."""
    out = work_dir(spark, "bucket-csv")
    write_bucket_csv(buckets.bucket_country_sum(summary(spark, folder)), out)
    return read_bucket_csv(spark, out)


def geojson_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Writes one FeatureCollection per layer; returns each document's ids as read back."""
    out = work_dir(spark, "layers")
    staged = work_dir(spark, "layer-rows")
    rows = maps.map_layer_rows(summary(spark, folder), country_codes(spark, folder),
                               shape_features(spark, folder))
    rows.write.parquet(staged)
    write_layers(spark.read.parquet(staged), out, ["kind", "band", "bucket"], props=["value"])
    layer_types = {"kind": "string", "band": "string", "bucket": "int"}
    return read_layer_summary(spark, out, layer_types).select("kind", "band", "bucket", "n_features", "ids")


def layer_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the map job; returns each layer's document, values, legend, palette and stops as read from its files."""
    summary_path = work_dir(spark, "summary")
    country_mood(spark, folder).write.parquet(summary_path)
    f = folder.rstrip("/")
    written = maps.run_map_layers(spark, summary_path, f"{f}/country_codes.parquet", f"{f}/country_shapes.parquet",
                                  work_dir(spark, "maps"), shapes_format="table")
    return read_complete_layers(spark, written["layers"], maps.LAYER_TYPES)


def url_list_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the export URL list in manifest order; returns it read back, numbered."""
    out = work_dir(spark, "url-list")
    write_url_list(manifest.manifest_filter(feed_manifest(spark, folder)), out)
    back = numbered_lines(spark, out)
    return back.select(F.col("line_no").cast("int").alias("line_no"), F.col("line").alias("url"))


# ---- manifest ------------------------------------------------------------------------

def manifest_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Export archive URLs of the manifest lines."""
    return manifest.manifest_filter(feed_manifest(spark, folder))


def url_basename(spark: SparkSession, folder: str) -> DataFrame:
    """Archive file name of each export URL."""
    return manifest.url_names(manifest.manifest_filter(feed_manifest(spark, folder)))


def manifest_head(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ten export URLs in manifest order."""
    return manifest.manifest_head(manifest.manifest_filter(feed_manifest(spark, folder)), n)


def manifest_count(spark: SparkSession, folder: str, max_files: int = 100) -> DataFrame:
    """Listed export URLs and how many a cap of 100 files admits."""
    return manifest.manifest_count(manifest.manifest_filter(feed_manifest(spark, folder)), max_files)


def manifest_checksum_check(spark: SparkSession, folder: str) -> DataFrame:
    """Size and MD5 check of every listed export archive."""
    arcs = table(spark, folder, "event_archives").select("path", "length", "content")
    return manifest.checksum_check(feed_manifest(spark, folder), arcs)


# ---- archives ------------------------------------------------------------------------

def archive_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every member line of every readable stored archive."""
    return arch.archive_lines(event_archives(spark, folder))


def archive_errors(spark: SparkSession, folder: str) -> DataFrame:
    """The archives (or members) that cannot be opened."""
    return arch.archive_errors(event_archives(spark, folder))


def clean_line(spark: SparkSession, folder: str) -> DataFrame:
    """Member lines with a flag for removed invalid UTF-8 bytes."""
    return arch.clean_lines(event_archives(spark, folder))


def skip_first_line(spark: SparkSession, folder: str) -> DataFrame:
    """Member lines without the first line of each member."""
    return members.skip_first_lines(arch.archive_lines(event_archives(spark, folder)))


def min_arity_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Member lines (after the first) with at least 61 tab-separated fields."""
    lines = members.skip_first_lines(arch.archive_lines(event_archives(spark, folder)))
    return members.min_arity_filter(lines)


def member_cap(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Lines (after the first) of the first five members in (archive, member) order."""
    lines = arch.archive_lines(event_archives(spark, folder))
    return members.skip_first_lines(members.member_cap(lines, n))


def merge_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every member line after the first as one gzip text data set; returns the lines."""
    out = work_dir(spark, "merged")
    staged = work_dir(spark, "merged-lines")
    lines = members.merge_files(members.skip_first_lines(arch.archive_lines(event_archives(spark, folder))))
    lines.write.parquet(staged)
    merged = spark.read.parquet(staged)
    merged.select("line").write.option("compression", "gzip").text(out)
    return merged


def ingest_events(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched records from the manifest, the archives and the gazetteer."""
    return ingest.ingest_events(feed_manifest(spark, folder), event_archives(spark, folder),
                                places(spark, folder))


def ingest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every listed archive and of each of its lines."""
    return ingest.reconcile_archives(feed_manifest(spark, folder), event_archives(spark, folder))


def world_mood_maps(spark: SparkSession, folder: str) -> DataFrame:
    """The whole pipeline from manifest and archives to map layers, in a fresh output folder."""
    from .plans.world_mood_maps import run_world_mood_maps
    f = folder.rstrip("/")
    return run_world_mood_maps(spark, f"{f}/feed_manifest.parquet", f"{f}/event_archives.parquet",
                               f"{f}/places.parquet", f"{f}/country_codes.parquet",
                               f"{f}/country_shapes.parquet", work_dir(spark, "world-mood-maps"))


def root_weight(spark: SparkSession, folder: str) -> DataFrame:
    """The root-event weight of every valid record (1.0 with the published base of 1)."""
    from .functions.scoring import root_weight as weight
    ev = event_projection(event_lines(spark, folder))
    return ev.select("file", "line_no", weight("is_root").alias("root_weight"))


def drop_blank_country(spark: SparkSession, folder: str) -> DataFrame:
    """The band summary without the blank country, the rows that can be mapped."""
    return buckets.drop_blank_country(summary(spark, folder))


def bucket_legend(spark: SparkSession, folder: str) -> DataFrame:
    """Legend text and colour palette of every band and absolute bucket that holds countries."""
    from .functions import labels
    keys = buckets.bucket_absolute(summary(spark, folder)).select("band", "bucket").distinct()
    return keys.select("band", "bucket", labels.legend("band", "bucket").alias("legend"),
                       labels.bucket_palette("bucket").alias("palette"))
