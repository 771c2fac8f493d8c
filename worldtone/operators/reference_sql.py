"""Reference SQL (DuckDB dialect) stating what the event-line queries return.

The statements read the raw tables registered as views under their own names
(``event_lines``, ``feed_manifest``, ``country_codes``...). They restate each
rule row by row, independently of the Spark plans, and serve as tests: the
Spark results must equal them. Lists are 1-based in DuckDB, so field ``i`` of a
record is ``f[i + 1]``.
"""

# Records: the line without one trailing \r, its tab fields and trimmed arity.
RECORDS_SQL = r"""
rec AS (
  SELECT file, line_no, line,
         string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f,
         len(string_split(rtrim(regexp_replace(line, '\r$', ''), chr(9)), chr(9))) AS arity
  FROM event_lines
)"""

# Validation reason of every record, first failing rule first.
REASONS_SQL = RECORDS_SQL + r""",
why AS (
  SELECT *, CASE
      WHEN arity <> 64 THEN 'arity'
      WHEN coalesce(f[26], '') = '' OR coalesce(f[31], '') = '' OR coalesce(f[32], '') = ''
        OR coalesce(f[33], '') = '' OR coalesce(f[34], '') = '' OR coalesce(f[35], '') = ''
        THEN 'empty_field'
      WHEN TRY_CAST(f[35] AS DOUBLE) IS NULL OR NOT isfinite(TRY_CAST(f[35] AS DOUBLE)) THEN 'bad_tone'
      ELSE 'ok' END AS reason
  FROM rec
)"""

# Typed measures and the impact score of valid records.
SCORED_SQL = REASONS_SQL + r""",
typed AS (
  SELECT file, line_no,
    CASE WHEN regexp_full_match(f[26], '[+-]?[0-9]+') THEN TRY_CAST(f[26] AS INTEGER) END AS r,
    TRY_CAST(f[31] AS DOUBLE) AS g,
    CASE WHEN regexp_full_match(f[32], '[+-]?[0-9]+') THEN TRY_CAST(f[32] AS INTEGER) END AS m,
    CASE WHEN regexp_full_match(f[33], '[+-]?[0-9]+') THEN TRY_CAST(f[33] AS INTEGER) END AS s,
    CASE WHEN regexp_full_match(f[34], '[+-]?[0-9]+') THEN TRY_CAST(f[34] AS INTEGER) END AS a,
    CAST(f[35] AS DOUBLE) AS tone, f[62] AS actor1_cc, f[63] AS actor2_cc, f[64] AS action_cc
  FROM why WHERE reason = 'ok'
),
weighted AS (
  SELECT *, pow(1.0e0 * CASE WHEN a = 0 THEN m * 'Infinity'::DOUBLE ELSE m::DOUBLE / a END,
                s * 1.2e0) AS weight
  FROM typed
),
scored AS (
  SELECT *, pow(weight * 1.8e0, g) + pow(1.0e0, r) AS raw_impact FROM weighted
),
ev AS (
  SELECT *, CASE WHEN raw_impact IS NULL OR isnan(raw_impact) THEN 0.0e0 ELSE raw_impact END AS impact
  FROM scored
),
obs AS (
  SELECT file, line_no, 'actor1' AS role, actor1_cc AS country, tone, impact FROM ev
  UNION ALL SELECT file, line_no, 'actor2', actor2_cc, tone, impact FROM ev
  UNION ALL SELECT file, line_no, 'action', action_cc, tone, impact FROM ev
),
rng AS (SELECT country, min(tone) AS lo, max(tone) AS hi, count(*) AS n FROM obs GROUP BY country),
cut AS (
  SELECT o.*, r.lo, r.hi, r.lo + (r.hi - r.lo) * 0.05e0 AS low_cut, r.hi - (r.hi - r.lo) * 0.05e0 AS high_cut
  FROM obs o JOIN rng r USING (country)
)"""

VALIDATION_REPORT_SQL = "WITH " + REASONS_SQL + "\nSELECT reason, count(*) AS n FROM why GROUP BY reason"

VALID_EVENT_FILTER_SQL = ("WITH " + REASONS_SQL +
                          "\nSELECT file, line_no FROM why WHERE reason IN ('ok', 'bad_tone')")

IMPACT_SCORE_SQL = "WITH " + SCORED_SQL + "\nSELECT file, line_no, impact FROM ev"

MENTION_WEIGHT_SQL = "WITH " + SCORED_SQL + "\nSELECT file, line_no, weight FROM ev"

COUNTRY_FANOUT_SQL = "WITH " + SCORED_SQL + "\nSELECT file, line_no, role, country, tone, impact FROM obs"

COUNTRY_TONE_RANGE_SQL = "WITH " + SCORED_SQL + "\nSELECT country, lo, hi, n FROM rng"

TONE_RANGE_WINDOW_SQL = ("WITH " + SCORED_SQL +
                         "\nSELECT file, line_no, role, country, tone, lo, hi, low_cut, high_cut FROM cut")

BAND_BEST_SQL = ("WITH " + SCORED_SQL +
                 "\nSELECT file, line_no, role, country, tone FROM cut WHERE tone >= high_cut")

BAND_WORST_SQL = ("WITH " + SCORED_SQL +
                  "\nSELECT file, line_no, role, country, tone FROM cut WHERE tone <= low_cut")

BAND_MIDDLE_SQL = ("WITH " + SCORED_SQL + "\nSELECT file, line_no, role, country, tone FROM cut "
                   "WHERE tone >= low_cut AND tone <= high_cut")

# Per band and country: n, mean tone and mean impact, sum / max(1, n).
COUNTRY_MOOD_SQL = "WITH " + SCORED_SQL + r""",
per AS (
  SELECT country,
    count(*) FILTER (WHERE tone >= high_cut) AS nb,
    coalesce(sum(tone) FILTER (WHERE tone >= high_cut), 0) AS tb,
    coalesce(sum(impact) FILTER (WHERE tone >= high_cut), 0) AS ib,
    count(*) FILTER (WHERE tone <= low_cut) AS nw,
    coalesce(sum(tone) FILTER (WHERE tone <= low_cut), 0) AS tw,
    coalesce(sum(impact) FILTER (WHERE tone <= low_cut), 0) AS iw,
    count(*) FILTER (WHERE tone >= low_cut AND tone <= high_cut) AS na,
    coalesce(sum(tone) FILTER (WHERE tone >= low_cut AND tone <= high_cut), 0) AS ta,
    coalesce(sum(impact) FILTER (WHERE tone >= low_cut AND tone <= high_cut), 0) AS ia
  FROM cut GROUP BY country
),
summary AS (
  SELECT 'best5' AS band, country, nb AS n, tb / greatest(nb, 1) AS tone, ib / greatest(nb, 1) AS impact FROM per
  UNION ALL SELECT 'worst5', country, nw, tw / greatest(nw, 1), iw / greatest(nw, 1) FROM per
  UNION ALL SELECT 'avg', country, na, ta / greatest(na, 1), ia / greatest(na, 1) FROM per
)"""

COUNTRY_MOOD_RESULT_SQL = COUNTRY_MOOD_SQL + "\nSELECT band, country, n, tone, impact FROM summary"

# Absolute tone buckets of the summary, country '' dropped.
BUCKET_ABSOLUTE_SQL = COUNTRY_MOOD_SQL + r""",
bucketed AS (
  SELECT band, country, tone, impact, CASE
      WHEN tone >= -100 AND tone < -50 THEN 0 WHEN tone >= -50 AND tone < 0 THEN 1
      WHEN tone >= 0 AND tone < 50 THEN 2 WHEN tone >= 50 AND tone <= 100 THEN 3 END AS bucket
  FROM summary WHERE country <> '' AND NOT isnan(tone)
)
SELECT band, country, tone, bucket FROM bucketed WHERE bucket IS NOT NULL"""

ISO_ALPHA3_JOIN_SQL = COUNTRY_MOOD_SQL + r"""
SELECT s.band, s.country, c.alpha3 FROM summary s LEFT JOIN country_codes c ON s.country = c.alpha2
WHERE s.country <> ''"""

# Relative buckets per band over mapped countries.
RELATIVE_SQL = COUNTRY_MOOD_SQL + r""",
mapped AS (
  SELECT s.band, c.alpha3, s.tone, s.impact FROM summary s JOIN country_codes c ON s.country = c.alpha2
  WHERE s.country <> ''
),
edges AS (
  SELECT band, min(tone) AS e0, max(tone) AS e4 FROM mapped GROUP BY band
),
rel AS (
  SELECT m.*, CASE
      WHEN tone >= e0 AND tone < e0 + (e4 - e0) / 4.0e0 THEN 0
      WHEN tone >= e0 + (e4 - e0) / 4.0e0 AND tone < e0 + (e4 - e0) * 2.0e0 / 4.0e0 THEN 1
      WHEN tone >= e0 + (e4 - e0) * 2.0e0 / 4.0e0 AND tone < e0 + (e4 - e0) * 3.0e0 / 4.0e0 THEN 2
      WHEN tone >= e0 + (e4 - e0) * 3.0e0 / 4.0e0 AND tone < e4 THEN 3 END AS bucket
  FROM mapped m JOIN edges USING (band)
)"""

BUCKET_RELATIVE_SQL = RELATIVE_SQL + "\nSELECT band, alpha3, tone, bucket FROM rel WHERE bucket IS NOT NULL"

RELATIVE_EDGES_SQL = RELATIVE_SQL + r"""
SELECT band, [e0, e0 + (e4 - e0) / 4.0e0, e0 + (e4 - e0) * 2.0e0 / 4.0e0, e0 + (e4 - e0) * 3.0e0 / 4.0e0, e4]
  AS edges FROM edges"""

# Export URLs of the manifest: lines containing 'export' with at least three tokens.
MANIFEST_URLS_SQL = r"""
urls AS (
  SELECT line_no, string_split(l, ' ')[3] AS url
  FROM (SELECT line_no, regexp_replace(line, '\r$', '') AS l FROM feed_manifest)
  WHERE contains(l, 'export') AND len(string_split(l, ' ')) >= 3
)"""

MANIFEST_FILTER_SQL = "WITH " + MANIFEST_URLS_SQL + "\nSELECT line_no, url FROM urls"

URL_BASENAME_SQL = ("WITH " + MANIFEST_URLS_SQL +
                    "\nSELECT line_no, url, string_split(url, '/')[-1] AS name FROM urls")

MANIFEST_COUNT_SQL = ("WITH " + MANIFEST_URLS_SQL +
                      "\nSELECT count(*) AS total, least(count(*), 100) AS selected FROM urls")

MANIFEST_HEAD_SQL = "WITH " + MANIFEST_URLS_SQL + "\nSELECT line_no, url FROM urls ORDER BY line_no LIMIT 10"

THRESHOLD_SPLIT_SQL = r"""
SELECT state, unemployment, CASE WHEN unemployment > 1 THEN 1 ELSE 2 END AS layer
FROM indicator_rows WHERE unemployment IS NOT NULL AND NOT isnan(unemployment)"""

# Sum of mean impact per band, absolute bucket and country.
BUCKET_COUNTRY_SUM_SQL = BUCKET_ABSOLUTE_SQL.replace(
    "SELECT band, country, tone, bucket FROM bucketed WHERE bucket IS NOT NULL",
    "SELECT band, bucket, country, sum(impact) AS value FROM bucketed WHERE bucket IS NOT NULL "
    "GROUP BY band, bucket, country")

# Six colour stops over the mean impacts of each band's relative bucket.
COLOR_STOPS_SQL = RELATIVE_SQL + r"""
SELECT band, bucket, CASE WHEN isfinite(lo) AND isfinite(hi) THEN
    [lo, lo + (hi - lo) * 1.0e0 / 5.0e0, lo + (hi - lo) * 2.0e0 / 5.0e0, lo + (hi - lo) * 3.0e0 / 5.0e0,
     lo + (hi - lo) * 4.0e0 / 5.0e0, hi] END AS stops
FROM (SELECT band, bucket, min(impact) AS lo, max(impact) AS hi FROM rel WHERE bucket IS NOT NULL
      GROUP BY band, bucket)"""

EVENT_QUARANTINE_SQL = ("WITH " + REASONS_SQL +
                        "\nSELECT file, line_no, reason, line FROM why WHERE reason <> 'ok'")

EVENT_PROJECTION_SQL = ("WITH " + SCORED_SQL + "\nSELECT file, line_no, r AS is_root, g AS goldstein, "
                        "m AS num_mentions, s AS num_sources, a AS num_articles, tone, actor1_cc, actor2_cc, "
                        "action_cc FROM typed")

EVENT_TSV_SCAN_SQL = "WITH " + RECORDS_SQL + "\nSELECT file, line_no, len(f) AS n_fields, f AS fields FROM rec"

COUNTRY_OBSERVATION_COUNTS_SQL = ("WITH " + SCORED_SQL +
                                  "\nSELECT country, tone, impact, count(*) AS n FROM obs GROUP BY ALL")

# The three (lat, lon) pairs of records with at least 61 fields.
PAIRS_SQL = RECORDS_SQL + r""",
pairs AS (
  SELECT file, line_no, 'actor1' AS role, TRY_CAST(f[41] AS DOUBLE) AS lat, TRY_CAST(f[42] AS DOUBLE) AS lon,
         f, len(f) AS nf FROM rec WHERE len(f) >= 61
  UNION ALL SELECT file, line_no, 'actor2', TRY_CAST(f[49] AS DOUBLE), TRY_CAST(f[50] AS DOUBLE), f, len(f)
    FROM rec WHERE len(f) >= 61
  UNION ALL SELECT file, line_no, 'action', TRY_CAST(f[57] AS DOUBLE), TRY_CAST(f[58] AS DOUBLE), f, len(f)
    FROM rec WHERE len(f) >= 61
)"""

COORDINATE_PAIRS_SQL = "WITH " + PAIRS_SQL + "\nSELECT file, line_no, role, lat, lon FROM pairs"

# Nearest place of every distinct point by brute force: least distance, then lowest place_id.
NEAREST_SQL = PAIRS_SQL + r""",
pts AS (SELECT DISTINCT lat, lon FROM pairs WHERE isfinite(lat) AND isfinite(lon)),
nearest AS (
  SELECT p.lat, p.lon,
         min_by(q.place_id, (sqrt((p.lat - q.lat) * (p.lat - q.lat) + (p.lon - q.lon) * (p.lon - q.lon)), q.place_id))
           AS place_id
  FROM pts p, places q GROUP BY p.lat, p.lon
),
coded AS (SELECT n.lat, n.lon, n.place_id, q.country_code FROM nearest n JOIN places q USING (place_id))"""

NEAREST_COUNTRY_SQL = "WITH " + NEAREST_SQL + "\nSELECT lat, lon, place_id, country_code FROM coded"

ENRICH_COUNTRIES_SQL = "WITH " + NEAREST_SQL + r"""
SELECT x.file, x.line_no,
       max(CASE WHEN x.role = 'actor1' THEN coalesce(c.country_code, '') END) AS actor1_cc,
       max(CASE WHEN x.role = 'actor2' THEN coalesce(c.country_code, '') END) AS actor2_cc,
       max(CASE WHEN x.role = 'action' THEN coalesce(c.country_code, '') END) AS action_cc
FROM (SELECT *, row_number() OVER (PARTITION BY file, line_no, role) AS copy FROM pairs) x
LEFT JOIN coded c ON x.lat = c.lat AND x.lon = c.lon
GROUP BY x.file, x.line_no, x.copy"""

GEOCODE_AUDIT_SQL = "WITH " + NEAREST_SQL + r"""
SELECT x.f[64] AS stored, count(*) AS n, count(*) FILTER (WHERE x.f[64] IS DISTINCT FROM c.country_code) AS n_disagree
FROM pairs x LEFT JOIN coded c ON x.lat = c.lat AND x.lon = c.lon
WHERE x.role = 'action' AND x.nf >= 64 AND x.lat IS NOT NULL AND x.lon IS NOT NULL
GROUP BY x.f[64]"""

# Latest publication per event id among eligible records.
ENRICHED_EVENTS_MERGE_SQL = "WITH " + RECORDS_SQL + r"""
, cand AS (
  SELECT CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS event_id,
         CASE WHEN regexp_full_match(f[60], '[0-9]{14}') THEN TRY_CAST(f[60] AS BIGINT) END AS date_added,
         regexp_replace(line, '\r$', '') AS line
  FROM rec
)
SELECT event_id, max(struct_pack(d := date_added, l := line)).d AS date_added,
       max(struct_pack(d := date_added, l := line)).l AS line
FROM cand WHERE event_id IS NOT NULL AND date_added IS NOT NULL GROUP BY event_id"""

# Valid, scored events in their latest publication; line_no is the event id.
LATEST_SQL = ("stored AS (SELECT '' AS file, event_id AS line_no, line FROM (" + ENRICHED_EVENTS_MERGE_SQL + ")),"
              + SCORED_SQL.replace("FROM event_lines", "FROM stored"))

COUNTRY_HEADLINES_SQL = "WITH " + LATEST_SQL + r""",
spots AS (SELECT DISTINCT line_no AS event_id, country, tone, CAST(printf('%.8e', impact) AS DOUBLE) AS impact FROM obs WHERE country <> ''),
span AS (SELECT country, min(tone) AS lo, max(tone) AS hi, (max(tone) - min(tone)) * 0.05e0 AS m FROM spots GROUP BY country),
banded AS (
  SELECT 'best5' AS band, s.* FROM spots s JOIN span r USING (country) WHERE tone >= hi - m
  UNION ALL SELECT 'worst5', s.* FROM spots s JOIN span r USING (country) WHERE tone <= lo + m
  UNION ALL SELECT 'avg', s.* FROM spots s JOIN span r USING (country) WHERE tone >= lo + m AND tone <= hi - m
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY band, country ORDER BY impact DESC, event_id) AS rank FROM banded)
SELECT band, country, rank, event_id, tone, impact, f[61] AS url
FROM ranked JOIN why ON why.line_no = event_id WHERE rank <= 10"""

COUNTRY_RELATIONS_SQL = "WITH " + LATEST_SQL + r"""
SELECT actor1_cc AS source, actor2_cc AS target, count(*) AS n, count(*) FILTER (WHERE isfinite(g) AND g < 0) AS n_hostile,
       avg(g) FILTER (WHERE isfinite(g)) AS goldstein, avg(tone) AS tone
FROM ev WHERE actor1_cc <> '' AND actor2_cc <> '' AND actor1_cc <> actor2_cc GROUP BY ALL"""

MOOD_TREND_SQL = "WITH " + LATEST_SQL + r""",
dated AS (
  SELECT country, tone, CAST(try_strptime(f[60][1:8], '%Y%m%d') AS DATE) AS day
  FROM obs JOIN why USING (line_no) WHERE country <> ''
),
days AS (SELECT country, day, count(*) AS n, avg(tone) AS tone FROM dated WHERE day IS NOT NULL GROUP BY ALL)
SELECT d.country, d.day, any_value(d.n) AS n, any_value(d.tone) AS tone,
       avg(o.tone) FILTER (WHERE o.day > d.day - 7) AS week_tone, avg(o.tone) FILTER (WHERE o.day <= d.day - 7) AS prior_tone
FROM days d JOIN dated o ON o.country = d.country AND o.day <= d.day AND o.day > d.day - 14 GROUP BY d.country, d.day"""

PLACE_MOOD_SQL = "WITH " + LATEST_SQL + r""",
spots AS (
  SELECT tone, impact, TRY_CAST(f[57] AS DOUBLE) AS lat, TRY_CAST(f[58] AS DOUBLE) AS lon FROM ev JOIN why USING (line_no)
),
near AS (
  SELECT lat, lon, min(struct_pack(d := sqrt((lat - plat) * (lat - plat) + (lon - plon) * (lon - plon)), id := place_id)).id AS place_id
  FROM (SELECT DISTINCT lat, lon FROM spots WHERE isfinite(lat) AND isfinite(lon)),
       (SELECT place_id, lat AS plat, lon AS plon FROM places WHERE isfinite(lat) AND isfinite(lon)) GROUP BY lat, lon
)
SELECT place_id, p.name, p.country_code, p.lat, p.lon, count(*) AS n, avg(tone) AS tone, sum(impact) / count(*) AS impact
FROM spots s JOIN near USING (lat, lon) JOIN (SELECT DISTINCT place_id, name, country_code, lat, lon FROM places) p USING (place_id)
GROUP BY ALL"""

URL_LIST_SINK_SQL = ("WITH " + MANIFEST_URLS_SQL +
                     "\nSELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS line_no, url FROM urls")

SUMMARY_TEXT_SCAN_SQL = COUNTRY_MOOD_SQL + "\nSELECT band, country, tone, impact FROM summary"

FEATURE_SEMI_JOIN_SQL = COUNTRY_MOOD_SQL + r"""
SELECT feature_no, id FROM (
  SELECT feature_no, json_extract_string(regexp_replace(feature, 'np\.float64\(([-+.0-9eE]+)\)', '\1', 'g'), '$.id') AS id FROM country_shapes
) WHERE id IN (SELECT c.alpha3 FROM summary s JOIN country_codes c ON s.country = c.alpha2 WHERE s.band = 'avg')"""

ROOT_WEIGHT_SQL = "WITH " + SCORED_SQL + "\nSELECT file, line_no, pow(1.0e0, r) AS root_weight FROM typed"

DROP_BLANK_COUNTRY_SQL = COUNTRY_MOOD_SQL + "\nSELECT band, country, n, tone, impact FROM summary WHERE country <> ''"

# Legend '<band> <label>' and palette of each band and absolute bucket with countries.
BUCKET_LEGEND_SQL = BUCKET_ABSOLUTE_SQL.replace(
    "SELECT band, country, tone, bucket FROM bucketed WHERE bucket IS NOT NULL",
    "SELECT DISTINCT band, bucket, band || ' ' || ['muy malo', 'malo', 'bueno', 'muy bueno'][bucket + 1] AS legend, "
    "['OrRd', 'YlGn', 'PuBu', 'RdPu'][bucket + 1] AS palette FROM bucketed WHERE bucket IS NOT NULL")

REFERENCE_SQL = {
    "country_headlines": COUNTRY_HEADLINES_SQL,
    "country_relations": COUNTRY_RELATIONS_SQL,
    "mood_trend": MOOD_TREND_SQL,
    "place_mood": PLACE_MOOD_SQL,
    "validation_report": VALIDATION_REPORT_SQL,
    "valid_event_filter": VALID_EVENT_FILTER_SQL,
    "impact_score": IMPACT_SCORE_SQL,
    "mention_weight": MENTION_WEIGHT_SQL,
    "country_fanout": COUNTRY_FANOUT_SQL,
    "country_tone_range": COUNTRY_TONE_RANGE_SQL,
    "tone_range_window": TONE_RANGE_WINDOW_SQL,
    "band_best": BAND_BEST_SQL,
    "band_worst": BAND_WORST_SQL,
    "band_middle": BAND_MIDDLE_SQL,
    "country_mood": COUNTRY_MOOD_RESULT_SQL,
    "band_means": COUNTRY_MOOD_RESULT_SQL,
    "bucket_absolute": BUCKET_ABSOLUTE_SQL,
    "iso_alpha3_join": ISO_ALPHA3_JOIN_SQL,
    "bucket_relative": BUCKET_RELATIVE_SQL,
    "relative_edges": RELATIVE_EDGES_SQL,
    "bucket_country_sum": BUCKET_COUNTRY_SUM_SQL,
    "color_stops": COLOR_STOPS_SQL,
    "manifest_filter": MANIFEST_FILTER_SQL,
    "url_basename": URL_BASENAME_SQL,
    "manifest_count": MANIFEST_COUNT_SQL,
    "manifest_head": MANIFEST_HEAD_SQL,
    "threshold_split": THRESHOLD_SPLIT_SQL,
    "event_quarantine": EVENT_QUARANTINE_SQL,
    "event_projection": EVENT_PROJECTION_SQL,
    "event_tsv_scan": EVENT_TSV_SCAN_SQL,
    "country_observation_counts": COUNTRY_OBSERVATION_COUNTS_SQL,
    "coordinate_pairs": COORDINATE_PAIRS_SQL,
    "nearest_country": NEAREST_COUNTRY_SQL,
    "enrich_countries": ENRICH_COUNTRIES_SQL,
    "geocode_audit": GEOCODE_AUDIT_SQL,
    "enriched_events_merge": ENRICHED_EVENTS_MERGE_SQL,
    "url_list_sink": URL_LIST_SINK_SQL,
    "summary_text_scan": SUMMARY_TEXT_SCAN_SQL,
    "feature_semi_join": FEATURE_SEMI_JOIN_SQL,
    "root_weight": ROOT_WEIGHT_SQL,
    "drop_blank_country": DROP_BLANK_COUNTRY_SQL,
    "bucket_legend": BUCKET_LEGEND_SQL,
}
