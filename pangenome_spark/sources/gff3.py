"""GFF3 annotation held as one row per line (``file``, ``line_no``, ``text``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_COLUMNS = ("line_no", "contig", "source", "type", "start", "end", "score", "strand", "phase",
                   "feature_id", "parents", "attrs")


def percent_decode(c: Column) -> Column:
    """Decode %XX escapes (``%2C`` gives a comma); a plus sign stays a plus sign.

    Text with a malformed escape is kept as written.
    """
    return F.coalesce(F.try_url_decode(F.replace(c, F.lit("+"), F.lit("%2B"))), c)


def attribute_map(field: Column) -> Column:
    """Column 9 as a map: split on ``;`` then at the first ``=``; pieces without ``=`` are skipped;
    keys and values are percent-decoded and a later repeated key wins."""
    pieces = F.filter(F.split(field, ";", -1), lambda p: F.instr(p, "=") > 0)
    entries = F.transform(pieces, lambda p: F.struct(
        percent_decode(F.substring_index(p, "=", 1)).alias("k"),
        percent_decode(F.regexp_extract(p, r"^[^=]*=([\s\S]*)$", 1)).alias("v")))
    last_wins = F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))), lambda o: o["k"] == e["k"]))
    return F.map_from_entries(last_wins)


def _file(d: DataFrame) -> list[str]:
    return ["file"] if "file" in d.columns else []


def _clean(lines: DataFrame) -> DataFrame:
    return lines.select(*_file(lines), F.col("line_no").cast("long").alias("line_no"),
                        F.regexp_replace("text", "\r$", "").alias("t"))


def _data_lines(lines: DataFrame) -> DataFrame:
    return _clean(lines).filter((F.col("t") != "") & ~F.col("t").startswith("#"))


def _dot_null(c: Column) -> Column:
    return F.when(c == ".", F.lit(None)).otherwise(c)


def _typed(d: DataFrame) -> DataFrame:
    f = F.split("t", "\t", -1)

    def field(i: int) -> Column:
        return F.try_element_at(f, F.lit(i))

    attrs = attribute_map(field(9))
    return d.select(
        *_file(d), "line_no",
        field(1).alias("contig"), field(2).alias("source"), field(3).alias("type"),
        (field(4).try_cast("long") - 1).alias("start"), field(5).try_cast("long").alias("end"),
        _dot_null(field(6)).try_cast("double").alias("score"),
        _dot_null(field(7)).alias("strand"),
        _dot_null(field(8)).try_cast("int").alias("phase"),
        F.try_element_at(attrs, F.lit("ID")).alias("feature_id"),
        F.coalesce(F.split(F.try_element_at(attrs, F.lit("Parent")), ",", -1),
                   F.array().cast("array<string>")).alias("parents"),
        attrs.alias("attrs"),
        field(6).alias("score_field"), field(8).alias("phase_field"), field(9).alias("attr_field"),
        F.size(f).alias("_nf"), F.col("t").alias("text"),
    )


def _valid(d: DataFrame) -> Column:
    return (d["_nf"] == 9) & d["start"].isNotNull() & d["end"].isNotNull()


def parse_features(lines: DataFrame, keep_raw: bool = False, with_file: bool = False) -> DataFrame:
    """Typed features, one per well-formed data line (repeated lines included), ``with_file`` after their ``file``."""
    d = _typed(_data_lines(lines))
    d = d.filter(_valid(d))
    cols = ["file"] * with_file + list(FEATURE_COLUMNS) + (["score_field", "phase_field", "attr_field", "text"] if keep_raw else [])
    return d.select(*cols)


def quarantined_lines(lines: DataFrame, with_file: bool = False) -> DataFrame:
    """Data lines that are not features: line_no, text, reason (field_count or coordinates), ``with_file`` after their ``file``."""
    d = _typed(_data_lines(lines))
    return d.filter(~_valid(d)).select(
        *["file"] * with_file, "line_no", "text",
        F.when(d["_nf"] != 9, F.lit("field_count")).otherwise(F.lit("coordinates")).alias("reason"))


def unique_features(lines: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Features with identical repeated lines counted once, at their first line number.

    Duplicates are removed on the raw text before parsing, with a partial (map-side) aggregate, so a
    line repeated many times costs no more than one.
    """
    first = _clean(lines).groupBy("t").agg(F.min("line_no").alias("line_no"))
    return parse_features(first.select("line_no", F.col("t").alias("text")), keep_raw)


def contig_subset(lines: DataFrame, contig: str) -> DataFrame:
    """Lines kept when cutting an annotation down to one contig, with their line numbers.

    ``##sequence-region`` lines are kept when they contain the contig name anywhere; other ``#``
    lines are kept; any other line (empty ones too) only when its text before the first tab equals
    the contig name.
    """
    t = F.col("text")
    keep = (F.when(t.startswith("##sequence-region"), F.instr(t, F.lit(contig)) > 0)
            .when(t.startswith("#"), F.lit(True))
            .otherwise(F.substring_index(t, "\t", 1) == F.lit(contig)))
    return lines.select(F.col("line_no").cast("long").alias("line_no"), "text").filter(keep)
