"""Text outputs: URL lists, gzip TSV records and the band-summary tuple text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.doubles import java_double_text
from ..functions.text import TAB


def write_url_list(urls: DataFrame, path: str, order_col: str = "line_no",
                   url_col: str = "url") -> None:
    """One URL per line in ``order_col`` order, as a single text file.

    The list has one line per selected archive, so a single ordered output task is
    the intended shape of the file.
    """
    (urls.select(order_col, url_col).repartitionByRange(1, order_col)
     .sortWithinPartitions(order_col).select(url_col)
     .write.mode("overwrite").text(path))


def write_event_tsv(records: DataFrame, path: str, fields_col: str = "fields") -> None:
    """Gzip UTF-8 text, fields joined by tabs, null written as '' so no column shifts."""
    (records.select(F.array_join(F.col(fields_col), TAB, "").alias("value"))
     .write.mode("overwrite").option("compression", "gzip").text(path))


def summary_tuple(country: str = "country", tone: str = "tone", impact: str = "impact") -> F.Column:
    """'(CC,tone,impact)' with Java's double text (shortest round-trip digits, E notation)."""
    return F.concat(F.lit("("), F.col(country), F.lit(","), java_double_text(tone),
                    F.lit(","), java_double_text(impact), F.lit(")"))


def write_summary_text(summary: DataFrame, path: str,
                       bands: tuple[str, ...] = ("best5", "worst5", "avg")) -> None:
    """One folder per band, named by the band (best5, worst5, avg), one tuple line per country.

    ``summary`` should be a written table: it is read once per band.
    """
    lines = summary.select("band", summary_tuple().alias("value"))
    for band in bands:
        (lines.filter(F.col("band") == band).select("value")
         .write.mode("overwrite").text(f"{path.rstrip('/')}/{band}"))
