"""Checks on landed files before they are loaded: quality counts, rejected
lines, repeated keys, encoding, and what a load would change in the store.

All of them parse lines with the rules of ``medreg.sources.feed`` and compare
with the stored tables through joins or signed-count aggregations; nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medreg.functions.columns import lenient_double, normalize_na
from medreg.operators.upsert import last_line_per_key
from medreg.schemas import (ALERTES, BY_FILE, FEED_ENCODING, GENERIQUES, PRESENTATIONS,
                            SPECIALITES, TableSpec)
from medreg.sources.feed import (FILE_KEYS, key_position, layout_fields, layout_length,
                                 na_field_count, parse_file_lines, select_file, split_lines,
                                 with_width)

UPSERT_FILES = (SPECIALITES.source_file, PRESENTATIONS.source_file)


def _classified_lines(feed: DataFrame) -> DataFrame:
    """Every feed line with its file's width and its parse outcome flags."""
    w = with_width(split_lines(feed))
    n = F.col("n_fields")
    layout_len = layout_length(F.col("source_file"))
    kept = ~F.col("blank")
    return (w.withColumn("layout_len", layout_len)
            .withColumn("wide", kept & (n > F.col("width")))
            .withColumn("parsed", kept & (n <= F.col("width"))))


def feed_quality_report(feed: DataFrame) -> DataFrame:
    """Per landed file: lines, blank, too wide, parsed, short, NA fields, null keys
    and the file's width.

    One pass over the raw lines: lines are first combined per (file, blank, field
    count), which keeps the lowest line number of each field count; the file's
    width is then read off that small frame, so no line is parsed twice."""
    c = split_lines(feed)
    layout_len = layout_length(F.col("source_file"))
    key_pos = F.coalesce(key_position(F.col("source_file")), F.lit(0))
    key_null = normalize_na(F.get(F.col("raw_fields"), key_pos)).isNull()
    per_count = (c.groupBy(*FILE_KEYS, "blank", "n_fields")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.min("line_no").alias("first_line"),
                      F.count_if(F.col("n_fields") < layout_len).alias("short"),
                      F.sum(na_field_count(F.col("raw_fields"), F.col("n_fields"), layout_len))
                      .alias("na"),
                      F.count_if(key_null).alias("null_key")))
    first_kept = F.min_by(F.when(~F.col("blank"), F.col("n_fields")),
                          F.when(~F.col("blank"), F.col("first_line")))
    with_width = per_count.withColumn("width", first_kept.over(Window.partitionBy(*FILE_KEYS)))
    parsed = ~F.col("blank") & (F.col("n_fields") <= F.col("width"))
    wide = ~F.col("blank") & (F.col("n_fields") > F.col("width"))
    zero = F.lit(0).cast("long")
    return (with_width.groupBy(*FILE_KEYS)
            .agg(F.sum("lines").cast("long").alias("lines"),
                 F.coalesce(F.sum(F.when(F.col("blank"), F.col("lines"))), zero).cast("long").alias("blank_lines"),
                 F.max("width").cast("long").alias("width"),
                 F.coalesce(F.sum(F.when(wide, F.col("lines"))), zero).cast("long").alias("wide_lines"),
                 F.coalesce(F.sum(F.when(parsed, F.col("lines"))), zero).cast("long").alias("parsed_lines"),
                 F.coalesce(F.sum(F.when(parsed, F.col("short"))), zero).cast("long").alias("short_lines"),
                 F.coalesce(F.sum(F.when(parsed, F.col("na"))), zero).cast("long").alias("na_fields"),
                 F.coalesce(F.sum(F.when(parsed, F.col("null_key"))), zero).cast("long")
                 .alias("null_key_lines")))


def rejected_lines(feed: DataFrame) -> DataFrame:
    """Lines a load would drop, with a reason: ``too_wide`` (more fields than the
    file's width) or ``null_key`` (a product or pack line without its key)."""
    c = _classified_lines(feed)
    key_pos = key_position(F.col("source_file"))
    key_value = normalize_na(F.get(F.col("raw_fields"), key_pos))
    reason = (F.when(F.col("wide"), F.lit("too_wide"))
              .when(F.col("parsed") & key_pos.isNotNull() & key_value.isNull(), F.lit("null_key")))
    return (c.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("snapshot", "source_file", "line_no", "reason", "line"))


def duplicate_key_report(feed: DataFrame) -> DataFrame:
    """Product and pack keys found on several parsed lines of one file, with the
    line the upsert keeps and whether all copies are identical."""
    parts = []
    for name in UPSERT_FILES:
        spec = BY_FILE[name]
        lines = feed.filter(F.col("source_file") == F.lit(name))
        c = with_width(split_lines(lines))
        parsed = c.filter(~F.col("blank") & (F.col("n_fields") <= F.col("width")))
        fields = layout_fields(F.col("raw_fields"), len(spec.file_fields))
        parts.append(parsed.select(*FILE_KEYS, "line_no", fields.alias("fields"))
                     .withColumn("key", F.col("fields")[spec.key_position]))
    rows = parts[0].unionByName(parts[1])
    return (rows.filter(F.col("key").isNotNull())
            .groupBy(*FILE_KEYS, "key")
            .agg(F.count(F.lit(1)).alias("lines"), F.max("line_no").alias("kept_line_no"),
                 F.min("fields").alias("_lo"), F.max("fields").alias("_hi"))
            .filter(F.col("lines") >= 2)
            .select(*FILE_KEYS, "key", "lines", "kept_line_no",
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def encoding_suspects(feed: DataFrame) -> DataFrame:
    """Per landed file: lines with bytes of 128 or more, and how many of those are
    valid UTF-8, a sign that the file was not written in latin-1."""
    latin = F.decode(F.col("line"), "ISO-8859-1")
    high = latin.rlike("[\\x{80}-\\x{FF}]")
    valid_utf8 = F.is_valid_utf8(F.col("line").cast("string"))
    stats = (feed.groupBy(*FILE_KEYS)
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.count_if(high).alias("high_byte_lines"),
                  F.count_if(high & valid_utf8).alias("utf8_lines")))
    return stats.withColumn(
        "utf8_share",
        F.when(F.col("high_byte_lines") > 0,
               F.col("utf8_lines").cast("double") / F.col("high_byte_lines").cast("double")))


# --------------------------------------------------------------------------- changes
def latest_parsed(feed: DataFrame, spec: TableSpec, snapshot: str | None = None,
                  encoding: str = FEED_ENCODING) -> DataFrame:
    """Parsed lines of one file of ``spec`` (newest snapshot by default), named by
    the file layout, NULL keys dropped, the last line per key kept."""
    parsed = parse_file_lines(select_file(feed, spec.source_file, snapshot), spec.file_fields,
                              encoding)
    return last_line_per_key(parsed.drop("snapshot", "source_file"), spec.key)


def _classify(stored: DataFrame, latest: DataFrame, spec: TableSpec) -> DataFrame:
    """Full outer join by key: ``change`` and ``changed_fields`` per key."""
    key = spec.key
    fields = [f for f in spec.file_fields if f != key]
    s = stored.select(key, *[F.col(f).alias(f"s_{f}") for f in fields], F.lit(True).alias("_s"))
    n = latest.select(key, *[F.col(f).alias(f"n_{f}") for f in fields], F.lit(True).alias("_n"))
    j = s.join(n, key, "full_outer")
    diffs = F.filter(F.array(*[F.when(~F.col(f"s_{f}").eqNullSafe(F.col(f"n_{f}")), F.lit(f))
                               for f in spec.file_fields if f != key]),
                     lambda x: x.isNotNull())
    change = (F.when(F.col("_s").isNull(), F.lit("new"))
              .when(F.col("_n").isNull(), F.lit("missing"))
              .when(F.size(diffs) > 0, F.lit("changed"))
              .otherwise(F.lit("same")))
    return j.select(key, change.alias("change"),
                    F.when(change == F.lit("changed"), diffs)
                    .otherwise(F.array().cast("array<string>")).alias("changed_fields"))


def product_changes(specialites: DataFrame, feed: DataFrame,
                    snapshot: str | None = None) -> DataFrame:
    """What loading a products file would do to each product code."""
    return _classify(specialites, latest_parsed(feed, SPECIALITES, snapshot), SPECIALITES)


def upsert_change_summary(specialites: DataFrame, presentations: DataFrame, feed: DataFrame,
                          snapshot: str | None = None) -> DataFrame:
    """Keys a load of each upserted file would add, change, leave or keep absent.
    Files absent from the snapshot give no rows."""
    chosen = feed.agg(F.max("snapshot")).scalar() if snapshot is None else F.lit(snapshot)
    in_snapshot = feed.filter(F.col("snapshot") == chosen)
    parts = []
    for spec, stored in ((SPECIALITES, specialites), (PRESENTATIONS, presentations)):
        rows = in_snapshot.filter(F.col("source_file") == F.lit(spec.source_file))
        parsed = parse_file_lines(rows, spec.file_fields).drop("snapshot", "source_file")
        latest = last_line_per_key(parsed, spec.key)
        present_file = rows.select("source_file").limit(1)
        counts = (_classify(stored, latest, spec).groupBy("change")
                  .agg(F.count(F.lit(1)).alias("keys"))
                  .withColumn("source_file", F.lit(spec.source_file)))
        parts.append(counts.join(F.broadcast(present_file), "source_file", "left_semi"))
    return parts[0].unionByName(parts[1]).select("source_file", "change", "keys")


def pack_price_changes(presentations: DataFrame, feed: DataFrame,
                       snapshot: str | None = None) -> DataFrame:
    """Packs whose price text before fees differs between store and file."""
    latest = latest_parsed(feed, PRESENTATIONS, snapshot).select(
        "cip13", "cis", F.col("prix_sans_honoraires").alias("new_price"))
    stored = presentations.select("cip13", F.col("prix_sans_honoraires").alias("old_price"))
    return (stored.join(latest, "cip13")
            .filter(~F.col("old_price").eqNullSafe(F.col("new_price")))
            .select("cip13", "cis", "old_price", "new_price",
                    lenient_double("old_price").alias("old_value"),
                    lenient_double("new_price").alias("new_value")))


def group_membership_changes(generiques: DataFrame, feed: DataFrame,
                             snapshot: str | None = None) -> DataFrame:
    """Distinct (group, product) memberships present on one side only. One
    aggregation over both sides; NULL groups or codes compare equal."""
    parsed = parse_file_lines(select_file(feed, GENERIQUES.source_file, snapshot),
                              GENERIQUES.file_fields)
    both = (generiques.select("id_groupe", "cis", F.lit(1).alias("_s"), F.lit(0).alias("_f"))
            .unionByName(parsed.select("id_groupe", "cis", F.lit(0).alias("_s"), F.lit(1).alias("_f"))))
    sides = both.groupBy("id_groupe", "cis").agg(F.max("_s").alias("_s"), F.max("_f").alias("_f"))
    return (sides.filter(F.col("_s") != F.col("_f"))
            .select("id_groupe", "cis",
                    F.when(F.col("_f") == 1, F.lit("added")).otherwise(F.lit("removed")).alias("change")))


def alert_changes(alertes: DataFrame, feed: DataFrame, snapshot: str | None = None) -> DataFrame:
    """Notices (cis, type, link) whose number of copies differs between store and
    file: a signed count per notice in one aggregation."""
    parsed = parse_file_lines(select_file(feed, ALERTES.source_file, snapshot), ALERTES.file_fields)
    signed = (alertes.select("cis", "type_info", "lien_html", F.lit(-1).alias("_d"))
              .unionByName(parsed.select("cis", "type_info", "lien_html", F.lit(1).alias("_d"))))
    diff = (signed.groupBy("cis", "type_info", "lien_html").agg(F.sum("_d").alias("_d"))
            .filter(F.col("_d") != 0))
    return diff.select("cis", "type_info", "lien_html",
                       F.when(F.col("_d") > 0, F.lit("new")).otherwise(F.lit("gone")).alias("change"),
                       F.abs("_d").cast("long").alias("copies"))

