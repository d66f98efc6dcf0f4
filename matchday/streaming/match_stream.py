"""Streaming jobs over match rows that keep landing as files.

The source is a folder of Parquet files of match rows (the columns of the
stored match table: seven text fields, ``src_file``, ``line_no`` and
``loaded_at``), taken oldest first by file time, every row of a file in
the same micro-batch.

* :func:`start_team_season_stream` adds each batch's goal sums and counts per
  team and season to a versioned team-season table.
* :func:`start_league_summary_stream` does the same and rewrites the league
  summary from the merged team-season table, joined to a static team table.
* :func:`start_load_day_counts` counts files, rows and accepted rows per
  UTC landing day and emits a day once a later one has landed.
* :func:`start_weekly_goals` sums goals per league and kick-off week, with a
  lateness watermark on kick-off time: rows that arrive after it are dropped.

All progress lives in the checkpoint folder, so a stopped job resumes where
it stopped; batch outputs are written by batch id, so a replayed batch
rewrites the same version. The tables are their own state: a version is made of the
one before it and the new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions import float32_average, kickoff_time, utc_date
from ..operators import league
from ..operators.match_stats import team_leagues
from ..operators.validation import CLEAN_MATCHES_SQL, clean_matches, match_sides, with_validation
from ..schemas import MATCH_FIELDS
from ..sources.versioned import VersionedTable

MATCH_ROW_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in MATCH_FIELDS]
    + [T.StructField("src_file", T.StringType()),
       T.StructField("line_no", T.LongType()),
       T.StructField("loaded_at", T.TimestampType())])

TEAM_SEASON_KEYS = ("team_id", "season")


def match_row_stream(spark: SparkSession, folder: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of match rows from Parquet files landing in ``folder``, oldest first."""
    reader = spark.readStream.schema(MATCH_ROW_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(writer, checkpoint_folder: str, once: bool, processing_time: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_folder)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=processing_time)
    return writer.start()


def merge_team_seasons(table: VersionedTable, rows: DataFrame, batch_id: int) -> None:
    """Write version ``batch_id``: the previous version with the matches and goals of
    ``rows`` added, in one aggregation. The number of files follows the size of the table."""
    totals = match_sides(clean_matches(rows, keep=())).select(
        *TEAM_SEASON_KEYS, F.lit(1).cast("long").alias("matches"), F.col("goals_for").cast("long").alias("goals"))
    previous = table.latest(before=batch_id)
    if previous is not None:
        totals = table.read(previous).unionByName(totals)
    table.write(totals.groupBy(*TEAM_SEASON_KEYS).agg(
        F.sum("matches").alias("matches"), F.sum("goals").alias("goals")), batch_id)


def team_season_view(state: DataFrame) -> DataFrame:
    """Stage-one columns from stored (matches, goals) per team and season."""
    return state.select(
        "team_id", "season", F.col("matches").cast("int").alias("matches_played"),
        float32_average("goals", "matches").alias("avg_goals_per_match"))


def start_team_season_stream(spark: SparkSession, rows: DataFrame, table_folder: str,
                             checkpoint_folder: str, once: bool = False,
                             processing_time: str = "1 minute") -> StreamingQuery:
    """Keep the team-season table under ``table_folder`` current as rows land."""
    table = VersionedTable(spark, table_folder)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_team_seasons(table, batch, batch_id)

    return _start(rows.writeStream.foreachBatch(merge), checkpoint_folder, once, processing_time)


def read_team_season_table(spark: SparkSession, table_folder: str) -> DataFrame:
    return team_season_view(VersionedTable(spark, table_folder).read())


def start_league_summary_stream(spark: SparkSession, rows: DataFrame, teams: DataFrame,
                                table_folder: str, league_folder: str, checkpoint_folder: str,
                                once: bool = False, processing_time: str = "1 minute") -> StreamingQuery:
    """Keep team-season totals across batches and rewrite the league table after each."""
    table = VersionedTable(spark, table_folder)
    leagues = VersionedTable(spark, league_folder)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_team_seasons(table, batch, batch_id)
        joined = league.league_team_seasons(team_season_view(table.read(batch_id)), teams)
        leagues.write(league.league_summary(joined), batch_id)

    return _start(rows.writeStream.foreachBatch(merge), checkpoint_folder, once, processing_time)


def read_league_table(spark: SparkSession, league_folder: str) -> DataFrame:
    return VersionedTable(spark, league_folder).read()


def merge_load_days(table: VersionedTable, rows: DataFrame, batch_id: int) -> None:
    """Write version ``batch_id``: the previous version with the counts of ``rows`` added.

    A day that can still gain rows has one row per file, so that a file which arrives in
    several batches counts once. Days before the latest one of the previous version are
    closed: they shrink to one row each, and rows that still arrive for them are dropped.
    """
    counts = with_validation(rows.select("src_file", "loaded_at", "home_score", "away_score", "date")).select(
        utc_date("loaded_at").alias("day"), "src_file", F.col("src_file").isNotNull().cast("long").alias("files"),
        F.lit(1).cast("long").alias("rows"), F.col("_reason").isNull().cast("long").alias("accepted")
    ).where(F.col("day").isNotNull())
    files = F.max("files")
    previous = table.latest(before=batch_id)
    known = None if previous is None else table.read(previous)
    last = None if known is None else known.agg(F.max("day")).first()[0]
    if last is not None:
        closed = F.col("day") < F.lit(last)
        known = known.withColumn("src_file", F.when(~closed, F.col("src_file")))
        counts = known.unionByName(counts.where(~closed))
        files = F.when(closed, F.sum("files")).otherwise(files)
    table.write(counts.groupBy("day", "src_file").agg(
        files.alias("files"), F.sum("rows").alias("rows"), F.sum("accepted").alias("accepted")), batch_id)


def load_day_view(stored: DataFrame) -> DataFrame:
    """One row per landing day from a version written by :func:`merge_load_days`."""
    return stored.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("files", "rows", "accepted")])


def _batches_before(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """Rows of ``folder/batch=<n>`` outputs with ``n < batch_id``, or None."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    done = [st.getPath().toString() for st in fs.listStatus(path)
            if st.getPath().getName().startswith("batch=")
            and st.getPath().getName()[len("batch="):].isdigit()
            and int(st.getPath().getName()[len("batch="):]) < batch_id
            and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]
    return spark.read.parquet(*done) if done else None


def start_load_day_counts(spark: SparkSession, rows: DataFrame, table_folder: str,
                          checkpoint_folder: str, closed_folder: str | None = None, once: bool = False,
                          processing_time: str = "1 minute") -> StreamingQuery:
    """Maintain per-day landing counts in a versioned table; see :func:`read_load_day_counts`.

    With ``closed_folder``, each day is also emitted there exactly once, in
    the batch whose rows close its window (a later day has landed). A
    replayed batch rewrites only its own ``batch=<id>`` folder and compares
    with the days closed by earlier batches, so nothing is emitted twice.
    """
    table = VersionedTable(spark, table_folder)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_load_days(table, batch, batch_id)
        if closed_folder is None:
            return
        merged = load_day_view(table.read(batch_id))
        last_day = merged.agg(F.max("day")).first()[0]
        newly = merged.where(F.col("day") < F.lit(last_day))
        earlier = _batches_before(spark, closed_folder, batch_id)
        if earlier is not None:
            newly = newly.join(earlier.select("day"), "day", "left_anti")
        newly.write.mode("overwrite").parquet(f"{closed_folder}/batch={batch_id}")

    return _start(rows.writeStream.foreachBatch(merge), checkpoint_folder, once, processing_time)


def read_closed_load_days(spark: SparkSession, closed_folder: str) -> DataFrame:
    """Days emitted once their window closed, with their final counts."""
    return spark.read.parquet(closed_folder).select("day", "files", "rows", "accepted")


def read_load_day_counts(spark: SparkSession, table_folder: str) -> DataFrame:
    return load_day_view(VersionedTable(spark, table_folder).read())


def weekly_goals(rows: DataFrame, teams: DataFrame, lateness: str = "14 days") -> DataFrame:
    """Goals per league and kick-off week (weeks start on Monday, UTC).

    Each accepted side counts in every league its team is listed in. A row that
    landed more than ``lateness`` after its kick-off is dropped, and so is one that
    landed before it, since its score cannot be real and its date would close weeks
    too early. The watermark (latest kick-off seen minus ``lateness``) then never
    passes a row still to come, so the result does not depend on how files are split
    into triggers. A week is emitted once the watermark passes its end.
    """
    clean = clean_matches(rows, keep=("loaded_at",)).withColumn("kickoff", kickoff_time("date"))
    in_time = F.col("kickoff").between(F.col("loaded_at") - F.expr(f"INTERVAL {lateness}"), F.col("loaded_at"))
    sides = match_sides(clean.where(in_time), keep=("kickoff",))
    leagues = team_leagues(teams)
    return (sides.join(leagues, "team_id")
            .withWatermark("kickoff", lateness)
            .groupBy(F.window("kickoff", "7 days", startTime="4 days"), "league")
            .agg(F.count(F.lit(1)).alias("sides"), F.sum("goals_for").alias("goals"))
            .select("league", F.col("window.start").alias("week_start"),
                    F.col("window.end").alias("week_end"), "sides", "goals"))


def start_weekly_goals(spark: SparkSession, rows: DataFrame, teams: DataFrame, output_folder: str,
                       checkpoint_folder: str, lateness: str = "14 days", once: bool = False,
                       processing_time: str = "1 minute") -> StreamingQuery:
    """Append closed weeks to a Parquet folder (exactly once via the file sink log)."""
    writer = (weekly_goals(rows, teams, lateness).writeStream.outputMode("append")
              .format("parquet").option("path", output_folder))
    return _start(writer, checkpoint_folder, once, processing_time)


# Reference SQL (DuckDB) for the per-day landing counts, computed in one batch.
LOAD_DAY_COUNTS_SQL = f"""
SELECT CAST(timezone('UTC', m.loaded_at) AS DATE) AS day, count(DISTINCT m.src_file) AS files,
       count(*) AS rows, count(c.line_no) AS accepted
FROM match_csv m LEFT JOIN ({CLEAN_MATCHES_SQL}) c ON m.src_file = c.src_file AND m.line_no = c.line_no
GROUP BY 1
"""
