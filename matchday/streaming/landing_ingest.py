"""Ingest landed match CSV files into a match table and a quarantine table.

The file stream source remembers which files it has taken (in its
checkpoint), so a file is ingested once however often the job runs. Each
micro-batch writes its accepted and rejected records to a folder named by
the batch id, replacing that folder: when a batch is replayed after a
failure it carries the same files and rewrites the same folders, so no
record is lost or doubled.

Run it with ``once=True`` to take up every file present now and stop (a
scheduled batch ingest), or leave it running to ingest files as they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.validation import accepted, clean_sql, rejected, with_validation
from ..sources.files import SCAN_MATCH_FILES_SQL, match_records

MATCH_TABLE = "matches"
QUARANTINE_TABLE = "quarantine"


def landed_match_stream(spark: SparkSession, landing_folder: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of match CSV files as they land below ``landing_folder``.

    Files are taken oldest first (by modification time); each file's first
    line is skipped and lines are split as the batch reader does.
    """
    reader = spark.readStream.options(lineSep="\n", recursiveFileLookup=True, maxFileAge="36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return match_records(spark, reader.text(landing_folder), landing_folder)


def _write_batch(store_folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        validated = with_validation(batch).persist()
        try:
            keep = ("src_file",)
            accepted(validated, keep).write.mode("overwrite").parquet(
                f"{store_folder}/{MATCH_TABLE}/batch={batch_id}")
            rejected(validated, keep).write.mode("overwrite").parquet(
                f"{store_folder}/{QUARANTINE_TABLE}/batch={batch_id}")
        finally:
            validated.unpersist()
    return write


def start_landing_ingest(spark: SparkSession, landing_folder: str, store_folder: str,
                         checkpoint_folder: str, once: bool = False,
                         max_files_per_trigger: int | None = None,
                         processing_time: str = "1 minute") -> StreamingQuery:
    """Start ingesting ``landing_folder`` into the tables under ``store_folder``."""
    stream = landed_match_stream(spark, landing_folder, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(_write_batch(store_folder))
              .option("checkpointLocation", checkpoint_folder))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_landing_files(spark: SparkSession, landing_folder: str, store_folder: str,
                         checkpoint_folder: str) -> None:
    """Ingest every file that has landed and not been ingested yet, then stop."""
    query = start_landing_ingest(spark, landing_folder, store_folder, checkpoint_folder, once=True)
    query.awaitTermination()
    if query.exception():
        raise query.exception()


_MATCH_COLUMNS = ("src_file", "match_id", "home_team_id", "away_team_id", "home_score",
                  "away_score", "date", "attendance", "season")
_QUARANTINE_COLUMNS = ("src_file", "match_id", "home_team_id", "away_team_id", "home_score",
                       "away_score", "date", "attendance", "reason")


def _read_table(spark: SparkSession, folder: str, columns: tuple[str, ...]) -> DataFrame:
    return spark.read.parquet(folder).select(*columns)


def read_ingested_matches(spark: SparkSession, store_folder: str) -> DataFrame:
    """The match table: one row per accepted record ingested so far."""
    return _read_table(spark, f"{store_folder}/{MATCH_TABLE}", _MATCH_COLUMNS)


def read_quarantine(spark: SparkSession, store_folder: str) -> DataFrame:
    """The quarantine table: every rejected record with the field that failed."""
    return _read_table(spark, f"{store_folder}/{QUARANTINE_TABLE}", _QUARANTINE_COLUMNS)


def ingested_files(spark: SparkSession, store_folder: str) -> DataFrame:
    """Distinct files that reached either table."""
    m = read_ingested_matches(spark, store_folder).select("src_file")
    q = read_quarantine(spark, store_folder).select("src_file")
    return m.union(q).distinct().select(F.col("src_file"))


# Reference SQL (DuckDB) for the match table after every landed file was
# ingested once: the accepted records of the landed files.
INGEST_LANDING_FILES_SQL = clean_sql(f"({SCAN_MATCH_FILES_SQL})", keep="src_file")
