"""Landed text files: match CSV folders, team CSV folders, team-season TSV and
league JSON lines.

The two CSV inputs have different dialects. Match files are split at every
comma with no quote handling, and the first line of each file is skipped,
whatever it holds. Team files use ``"`` quotes; a quote inside is doubled or has a
backslash before it. Both are read as lines. Large files are split across tasks, and
only the split at offset 0 skips a line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import float32_text, strict_int
from ..operators.landing import split_record
from ..schemas import LEAGUE_SUMMARY, TEAM

# Marker for unquoted empty fields, so that a quoted empty field ("") keeps
# its empty-string value. It cannot occur in text input.
_UNQUOTED_EMPTY = "\u0000"


class MissingInputError(FileNotFoundError):
    """An input folder is missing or holds no files."""


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def require_files(spark: SparkSession, folder: str) -> None:
    """Raise :class:`MissingInputError` unless ``folder`` holds at least one file.

    Listing happens on the driver through the Hadoop file system and reads
    no data.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        raise MissingInputError(f"input folder {folder} does not exist")
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return
    raise MissingInputError(f"input folder {folder} holds no files")


def relative_file(spark: SparkSession, folder: str) -> F.Column:
    """Path of the row's file relative to ``folder`` (from the file metadata column)."""
    prefix = _qualified(spark, folder) + "/"
    path = F.col("_metadata.file_path")
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)


def _without_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first row of every split that starts at offset 0 of its file."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        files, starts = batch["src_file"], batch["start"].to_numpy()
        codes = files.dictionary_encode().indices.to_numpy()
        first = np.append((files[0].as_py(), starts[0]) != last,
                          (codes[1:] != codes[:-1]) | (starts[1:] != starts[:-1]))
        last = (files[-1].as_py(), starts[-1])
        yield batch.filter(pa.array(~(first & (starts == 0))))


def match_records(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Records of match files below ``folder``, read as ``lines`` by the text source
    in batch or as a stream."""
    text = F.regexp_replace("value", r"\r\z", "")
    # Split before the rows pass through Python: a filter on a field can't be moved below
    # that step, where it would split the line again for each time it names the field.
    records = (lines.select(relative_file(spark, folder).alias("src_file"),
                            F.col("_metadata.file_block_start").alias("start"), text.alias("line"))
               .select("src_file", "start", (F.col("line") == "").alias("blank"), *split_record(F.col("line"))))
    return records.mapInArrow(_without_first_lines, records.schema).where("not blank").drop("start", "blank")


def read_match_files(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every match CSV file below ``folder``.

    Each file's first line is skipped, even a blank one; empty lines are skipped; a trailing
    carriage return belongs to the line break. Every other line is split at
    each comma with no quote handling, so quotes and spaces stay in the
    values. The first seven fields are kept (missing or empty ones are
    null) together with ``src_file``, the file's path relative to
    ``folder``.
    """
    require_files(spark, folder)
    return match_records(spark, spark.read.text(folder, lineSep="\n", recursiveFileLookup=True), folder)


# A comma and the field behind it: quoted, with \\" or "" for a quote inside, or plain.
_FIELD = r''',("(?:[^"\\]++|\\.|"")*+"|[^,]*)'''


def _team_field(raw: F.Column) -> F.Column:
    inner = F.substr(raw, F.lit(2), F.length(raw) - 2)
    quoted = raw.rlike(r'(?s)\A".*"\z') & (F.length(raw) >= 2)
    return F.when(quoted, F.regexp_replace(inner, r'\\(["\\])|"(")', "$1$2")).when(raw != "", raw)


def read_team_files(spark: SparkSession, folder: str, escape: str | None = None) -> DataFrame:
    """Team records of every team CSV file below ``folder``.

    Comma separated, ``"`` quoted, one header line per file. A quote inside a quoted
    field may be written as ``\\"`` or as ``""``, both in one file, and a backslash is
    doubled. With an ``escape`` only this character may stand before a quote, and
    backslashes are plain text unless it is one. An unquoted empty field is null; a
    quoted empty field is the empty string. A record is one line.
    """
    require_files(spark, folder)
    if escape is not None:
        return (spark.read.schema(TEAM)
                .options(header=True, quote='"', escape=escape, nullValue=_UNQUOTED_EMPTY,
                         recursiveFileLookup=True, mode="PERMISSIVE")
                .csv(folder))
    lines = spark.read.text(folder, recursiveFileLookup=True)
    body = lines.select(F.col("_metadata.file_path").alias("src_file"), F.col("_metadata.file_block_start").alias("start"), "value")
    fields = F.regexp_extract_all(F.concat(F.lit(","), "value"), F.lit(_FIELD), F.lit(1))
    return (body.mapInArrow(_without_first_lines, body.schema).where("value <> ''").select(fields.alias("f"))
            .select(*[_team_field(F.get("f", F.lit(i))).alias(c) for i, c in enumerate(TEAM.fieldNames())]))


def team_season_lines(team_season: DataFrame) -> DataFrame:
    """Stage-one rows as headerless TSV lines, sorted by team and season in each file.

    Values are written as they are (no quoting, no trimming); the average is
    the shortest decimal of its 32-bit float, as in ``1.3333334``.
    """
    line = F.concat_ws(
        "\t", F.col("team_id"), F.col("season").cast("string"),
        F.col("matches_played").cast("string"), float32_text("avg_goals_per_match"))
    return (team_season.sortWithinPartitions("team_id", "season")
            .select(line.alias("value")))


def write_team_season_tsv(team_season: DataFrame, folder: str) -> None:
    """Write stage one as headerless TSV text files, replacing earlier output."""
    team_season_lines(team_season).write.mode("overwrite").text(folder)


def read_team_season_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a team-season TSV folder with types.

    ``team_id`` and ``season`` are text; ``matches_played`` is an integer and
    ``avg_goals_per_match`` a double, each null when the field is ``\\N`` or
    not a number. Empty text stays the empty string.
    """
    require_files(spark, folder)
    fields = F.split(F.col("value"), "\t")

    def field(i: int) -> F.Column:
        v = F.get(fields, i)
        return F.when(v != F.lit("\\N"), v)

    return spark.read.text(folder).select(
        field(0).alias("team_id"),
        field(1).alias("season"),
        strict_int(field(2)).alias("matches_played"),
        field(3).try_cast("double").alias("avg_goals_per_match"))


def write_league_json(league_summary: DataFrame, folder: str, single_file: bool = False) -> None:
    """Write league rows as JSON lines (null fields kept), replacing earlier output.

    ``single_file`` merges the result into one file; the league table has
    one row per league, so one task writes it.
    """
    out = league_summary.select(*LEAGUE_SUMMARY.fieldNames())
    if single_file:
        out = out.repartition(1)
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(folder)


def read_league_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read league JSON lines with the league-summary schema."""
    require_files(spark, folder)
    return spark.read.schema(LEAGUE_SUMMARY).json(folder)


# Reference SQL (DuckDB) for the records of landed match files, stated over
# their stored lines: line 1 and blank lines skipped, a trailing carriage
# return dropped, the first seven comma-separated fields kept.
SCAN_MATCH_FILES_SQL = """
SELECT src_file,
       nullif(split_part(t, ',', 1), '') AS match_id,
       nullif(split_part(t, ',', 2), '') AS home_team_id,
       nullif(split_part(t, ',', 3), '') AS away_team_id,
       nullif(split_part(t, ',', 4), '') AS home_score,
       nullif(split_part(t, ',', 5), '') AS away_score,
       nullif(split_part(t, ',', 6), '') AS date,
       nullif(split_part(t, ',', 7), '') AS attendance
FROM (SELECT src_file, line_no, regexp_replace(line, '\\r$', '') AS t FROM match_lines) l
WHERE line_no > 1 AND t <> ''
"""
