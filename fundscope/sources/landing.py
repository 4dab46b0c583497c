"""Raw export files as they land in storage: discovery, decoding and parsing.

Landed files are rows of (path, modified_at, content), the layout Spark's
``binaryFile`` source gives for a folder of files.  A file is an export when
its base name matches a manifest name without regard to case; the manifest
also gives its year.  Each file is decoded as a whole: the older export is
Latin-1, the others UTF-8 unless any byte sequence is not valid UTF-8, in
which case the whole file is read as Latin-1.

Parsing stays inside Spark expressions.  A file row is split into records
and each record into fields (RFC 4180 quoting); the header line is mapped
to the cleaning's column names per file.  Everything that is decided per
file (encoding, header mapping, aligned-USD backfill) is computed from the
file's own row; its records are then dealt over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.functions.csvtext import fields, first_record, records, strip_bom
from fundscope.functions.parsing import normalize_header, null_tokens
from fundscope.schema import PROJECT_COLUMNS, SCOPE_CURRENCY

LATIN1 = "ISO-8859-1"
UTF8 = "UTF-8"


def landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing_files table of a folder: path, modified_at, content; its files are dealt evenly to tasks."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/landing_files.parquet").repartition("path")


def landed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Files under a storage folder, read with Spark's binaryFile source, in the same layout."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder))
    return files.select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                        "content")


def export_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """file_name -> snapshot_year."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/export_manifest.parquet")


def base_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def _manifest_side(manifest: DataFrame) -> DataFrame:
    return manifest.select(F.lower("file_name").alias("__name"), "snapshot_year")


def discover(files: DataFrame, manifest: DataFrame, keep: tuple[str, ...] = ("content",),
             require: bool = True) -> DataFrame:
    """Export files among the landed files, each with its base name and year.

    Files matching no manifest name are left out; a path listed twice counts
    once; finding no export file at all raises FileNotFoundError unless
    ``require`` is off (a stream's batch may bring only other files).
    """
    named = files.withColumn("file_name", base_name(F.col("path")))
    found = named.join(_manifest_side(manifest), F.lower(F.col("file_name")) == F.col("__name"))
    found = found.select("path", "file_name", F.col("snapshot_year").cast("bigint"), *keep)
    paths = found.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("path").alias("d")).first()
    if paths["n"] == 0 and require:
        raise FileNotFoundError("no export file found among the landed files")
    if paths["n"] != paths["d"]:
        found = found.dropDuplicates(["path"])
    return found


def snapshot_discovery(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """path, file_name and snapshot_year of every export file."""
    return discover(files, manifest, keep=())


def with_encoding(found: DataFrame) -> DataFrame:
    """invalid_utf8 and the encoding the whole file is read in."""
    invalid = ~F.is_valid_utf8(F.col("content").cast("string"))
    encoding = (F.when(F.col("snapshot_year") == 2016, F.lit(LATIN1))
                .when(invalid, F.lit(LATIN1)).otherwise(F.lit(UTF8)))
    return found.withColumn("invalid_utf8", invalid).withColumn("encoding", encoding)


def encoding_detection(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """path, snapshot_year, invalid_utf8 and encoding of every export file."""
    return with_encoding(discover(files, manifest)).select(
        "path", "snapshot_year", "invalid_utf8", "encoding")


def decoded(found: DataFrame) -> DataFrame:
    """Each file's text, decoded as a whole in its encoding."""
    enc = with_encoding(found)
    text = (F.when(F.col("encoding") == UTF8, F.decode("content", UTF8))
            .otherwise(F.decode("content", LATIN1)))
    return enc.withColumn("text", strip_bom(text)).drop("content")


def _header_names(raw: Column) -> Column:
    """Normalized names per header position; NULL where the column is dropped."""
    norm = F.transform(raw, normalize_header)
    kept = F.transform(norm, lambda n: F.when((n != "") & ~n.startswith("unnamed"), n))
    has_id = F.array_contains(kept, "id")
    return F.transform(kept, lambda n: F.when((n == "id_") & ~F.coalesce(has_id, F.lit(False)), "id")
                       .otherwise(n))


def with_header(texts: DataFrame) -> DataFrame:
    """raw_header (fields of the first record) and names (mapped, NULL when dropped)."""
    raw = fields(first_record(F.col("text")))
    return texts.withColumn("raw_header", raw).withColumn("names", _header_names(F.col("raw_header")))


def header_mapping(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """path, position, raw_name, column_name and kept for every header field of every export."""
    heads = with_header(decoded(discover(files, manifest)))
    return heads.select(
        "path", F.posexplode(F.arrays_zip(F.col("raw_header").alias("raw_name"),
                                          F.col("names").alias("column_name"))).alias("position", "h"),
    ).select("path", F.col("position").cast("int"), F.col("h.raw_name").alias("raw_name"),
             F.col("h.column_name").alias("column_name"),
             F.col("h.column_name").isNotNull().alias("kept"))


def column_names(heads: DataFrame) -> list[str]:
    """Kept column names over all files, known columns in table order, others by name.

    Only the distinct header names reach the Spark driver.
    """
    found = {r[0] for r in heads.select(F.explode("names").alias("n")).where(F.col("n").isNotNull())
             .distinct().collect()}
    known = [c for c in PROJECT_COLUMNS if c in found]
    return known + sorted(found - set(known))


def quoted(name: str) -> str:
    """A column name that may hold dots or other signs, as Spark reads it."""
    return "`" + name.replace("`", "``") + "`"


def _field(name: str) -> Column:
    pos = F.array_position(F.col("names"), F.lit(name)).cast("int")
    return F.when(pos > 0, F.try_element_at(F.col("values"), pos))


def _file_has_values(name: str) -> Column:
    """Does any record of the file hold a non-null value in the named column?"""
    pos = F.array_position(F.col("names"), F.lit(name)).cast("int")
    body = F.slice(F.col("records"), 2, F.greatest(F.size("records") - 1, F.lit(1)))
    return F.when(pos > 0, F.exists(
        body, lambda r: null_tokens(F.try_element_at(fields(r), pos)).isNotNull())).otherwise(F.lit(False))


def parse_exports(found: DataFrame, backfill: bool = False) -> tuple[DataFrame, list[str]]:
    """Text rows of every export file: path, snapshot_year and the mapped columns.

    A record with more fields than its file's header raises an error.  With
    ``backfill`` the aligned USD columns are derived per file, as for export
    tables: when a file has no usable ``usd_goal_real`` it takes ``goal`` on
    its USD rows, and ``usd_pledged_real`` takes ``usd_pledged`` likewise.
    """
    names = column_names(with_header(decoded(found)).select("names"))
    heads = with_header(decoded(found)).withColumn("records", records(F.col("text"))).drop("text")
    if backfill:
        heads = (heads.withColumn("__goal_fill", ~_file_has_values("usd_goal_real"))
                 .withColumn("__pledged_fill", ~_file_has_values("usd_pledged_real")))
    rows = heads.select("*", F.posexplode("records").alias("__pos", "__record")).drop("records")
    # Records are dealt over all tasks before their fields are parsed, so a large file is shared work.
    rows = rows.where(F.col("__pos") > 0).repartition("path", "__pos").withColumn("values", fields(F.col("__record")))
    too_long = F.size("values") > F.size("raw_header")
    # A filter, so that the check also runs where no column of the record is read.
    rows = rows.where(F.when(too_long, F.raise_error(F.concat(
        F.lit("record with more fields than the header in "), F.col("path"),
        F.lit(" at record "), F.col("__pos").cast("string"))).cast("boolean")).otherwise(F.lit(True)))
    out_names = list(names)
    cols = [null_tokens(_field(n)).alias(n) for n in names]
    extra = []
    if backfill:
        for target in ("usd_goal_real", "usd_pledged_real"):
            if target not in out_names:
                out_names.append(target)
        extra = ["__goal_fill", "__pledged_fill"]
    parsed = rows.select("path", "snapshot_year", *cols, *extra)
    if backfill:
        is_usd = F.upper(F.col("currency")) == SCOPE_CURRENCY if "currency" in names else F.lit(False)
        goal = F.col("goal") if "goal" in names else F.lit(None).cast("string")
        pledge = F.col("usd_pledged") if "usd_pledged" in names else F.lit(None).cast("string")
        goal_real = F.col("usd_goal_real") if "usd_goal_real" in names else F.lit(None).cast("string")
        pledged_real = F.col("usd_pledged_real") if "usd_pledged_real" in names else F.lit(None).cast("string")
        parsed = parsed.select(
            *[quoted(c) for c in parsed.columns if c not in ("usd_goal_real", "usd_pledged_real") and not c.startswith("__")],
            F.when(F.col("__goal_fill"), F.when(is_usd, goal)).otherwise(goal_real).alias("usd_goal_real"),
            F.when(F.col("__pledged_fill"), F.when(is_usd, pledge)).otherwise(pledged_real).alias("usd_pledged_real"),
        )
    ordered = [c for c in PROJECT_COLUMNS if c in out_names] + [c for c in out_names if c not in PROJECT_COLUMNS]
    return parsed.select("path", "snapshot_year", *map(quoted, ordered)), ordered


def read_landing_exports(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every record of every export file as text, with path and year; no backfill, no dedupe."""
    rows, _ = parse_exports(discover(files, manifest))
    return rows


def landing_raw(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """The merged raw table from landed files: text rows with per-file USD backfill."""
    rows, _ = parse_exports(discover(files, manifest), backfill=True)
    return rows.drop("path")
