"""Map layers written as GeoJSON FeatureCollections, one document per layer.

A layer holds one feature per country, so a document is bounded by the number
of country shapes. Geometry text is spliced in unchanged (``to_json`` would
quote it as a string).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def feature_json(id_col: str = "alpha3", geometry_col: str = "geometry",
                 props: list[str] | None = None) -> Column:
    """A GeoJSON Feature: id and properties serialised by Spark, geometry spliced in as is."""
    head = F.to_json(F.struct(F.lit("Feature").alias("type"), F.col(id_col).alias("id"),
                              F.struct(*[F.col(p) for p in (props or [])]).alias("properties")))
    return F.concat(F.regexp_replace(head, "\\}\\z", ""),
                    F.lit(',"geometry":'), F.col(geometry_col), F.lit("}"))


def layer_documents(rows: DataFrame, layer_cols: list[str], id_col: str = "alpha3",
                    props: list[str] | None = None) -> DataFrame:
    """One FeatureCollection text per layer, features sorted by id."""
    feats = rows.select(*layer_cols, F.col(id_col).alias("_id"),
                        feature_json(id_col, "geometry", props).alias("_f"))
    return (feats.groupBy(*layer_cols)
            .agg(F.sort_array(F.collect_list(F.struct("_id", "_f"))).alias("_fs"))
            .select(*layer_cols, F.concat(F.lit('{"type":"FeatureCollection","features":['),
                                          F.array_join(F.transform("_fs", lambda s: s["_f"]), ","),
                                          F.lit("]}")).alias("value")))


def write_layers(rows: DataFrame, path: str, layer_cols: list[str], id_col: str = "alpha3",
                 props: list[str] | None = None) -> None:
    """``<path>/<col>=<v>/.../part-*.txt``, each holding one FeatureCollection document."""
    docs = layer_documents(rows, layer_cols, id_col, props)
    (docs.repartition(*layer_cols).write.mode("overwrite")
     .partitionBy(*layer_cols).text(path))


def write_complete_layers(rows: DataFrame, path: str, layer_cols: list[str], id_col: str = "alpha3") -> None:
    """``<path>/<col>=<v>/.../part-*.txt``: one FeatureCollection per layer with all that a map of it shows.

    ``rows`` hold ``legend``, ``palette``, ``stops``, ``value``, ``feature_no`` and ``feature`` (the whole
    feature's JSON text). Each feature comes once, in the order of ``feature_no``. Legend, palette, stops
    and the pairs of country and value are extra members of the document.
    """
    pair = F.when(F.col("value").isNotNull(), F.struct(F.col(id_col).alias("alpha3"), "value"))
    layers = rows.groupBy(*layer_cols).agg(
        *[F.first(c).alias(c) for c in ("legend", "palette", "stops")], F.sort_array(F.collect_set(pair)).alias("values"),
        F.sort_array(F.collect_set(F.struct("feature_no", "feature"))).alias("_fs"))
    head = F.to_json(F.struct(F.lit("FeatureCollection").alias("type"), "legend", "palette", "stops", "values"))
    document = F.concat(F.regexp_replace(head, "\\}\\z", ""), F.lit(',"features":['), F.array_join("_fs.feature", ","), F.lit("]}"))
    (layers.select(*layer_cols, document.alias("value")).repartition(*layer_cols).write.mode("overwrite")
     .partitionBy(*layer_cols).text(path))


def read_documents(spark: SparkSession, path: str, layer_types: dict[str, str] | None = None) -> DataFrame:
    """Each written document whole, with its layer columns.

    ``layer_types`` names the layer columns and their types, so that a layer set
    with no documents still reads back with those columns.
    """
    raw = spark.read.option("basePath", path).text(path, wholetext=True)
    for name, kind in (layer_types or {}).items():
        raw = raw.withColumn(name, (F.col(name) if name in raw.columns else F.lit(None)).cast(kind))
    return raw


def read_complete_layers(spark: SparkSession, path: str, layer_types: dict[str, str]) -> DataFrame:
    """What ``write_complete_layers`` wrote: layer columns, legend, palette, stops, values and the plain ``document``."""
    members = ("legend string, palette string, stops array<double>, "
               "values array<struct<alpha3: string, value: double>>, features array<string>")
    doc = read_documents(spark, path, layer_types).withColumn("_doc", F.from_json("value", members))
    return doc.select(*layer_types, "_doc.legend", "_doc.palette", "_doc.stops", "_doc.values",
                      F.concat(F.lit('{"type":"FeatureCollection","features":['), F.array_join("_doc.features", ","),
                               F.lit("]}")).alias("document"))


def read_layer_summary(spark: SparkSession, path: str, layer_types: dict[str, str] | None = None) -> DataFrame:
    """Per written document: its layer columns, number of features and sorted feature ids."""
    raw = read_documents(spark, path, layer_types)
    ids = F.from_json("value", "struct<type:string, features: array<struct<id:string>>>")
    return raw.select("*", ids.alias("_doc")).select(
        *[c for c in raw.columns if c != "value"],
        F.size("_doc.features").alias("n_features"),
        F.sort_array(F.transform("_doc.features", lambda f: f["id"])).alias("ids"))
