"""A feed of match changes for downstream users.

The first row of a match id is an event, and so is each later row that differs from
the row before it. Rows count in the order in which they landed: by load time, then
file, then line. Each micro-batch compares its rows with the last known version of the
same match ids and writes its events to a folder named by the batch id. A batch that is
replayed after a failure rewrites the same folder, so no event is lost or doubled.

The last versions are found in the events themselves; see
:class:`matchday.sources.versioned.NewestRows`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.repeats import repeated_keys, standing_alone, with_repeated
from ..schemas import MATCH_FIELDS
from ..sources.versioned import NewestRows, VersionedTable
from .match_stream import _start

EVENTS = ("src_file string, line_no bigint, loaded_at timestamp, match_id string, version int, "
          "changed_fields array<string>, old_home_score string, old_away_score string, "
          "home_score string, away_score string")

_COMPARED = MATCH_FIELDS[1:]
_ORDER = ("loaded_at", "src_file", "line_no")


def match_changes(rows: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The events among ``rows``, with the fields of their rows as ``now``.

    ``known`` has ``match_id``, ``now`` and ``version`` of matches seen before, of which the
    highest version counts. Rows without a match id and repeated headers are skipped. Only
    matches with several rows have to be compared; the others are events as they stand.
    """
    usable = rows.where(F.col("match_id").isNotNull() & (F.col("match_id") != "match_id"))
    landed = usable.select("match_id", *_ORDER, F.struct(*_COMPARED).alias("now"))
    repeated = repeated_keys(landed, "match_id", known=known)
    first = standing_alone(landed, repeated, "match_id").select(
        *_ORDER, "match_id", F.lit(1).alias("version"), F.when(F.lit(False), F.col("now")).alias("before"), "now")
    # A file lands as a whole, so what repeats within one can go first. This keeps an id
    # that fills whole files from reaching a single task with all its rows.
    in_file = Window.partitionBy("match_id", "loaded_at", "src_file").orderBy("line_no")
    landed = (with_repeated(landed, repeated, "match_id").withColumn("before", F.lag("now").over(in_file))
              .where(~F.col("now").eqNullSafe(F.col("before"))).drop("before")
              .withColumn("version", F.lit(None).cast("int")))
    if known is not None:
        seen = with_repeated(known, repeated, "match_id").groupBy("match_id").agg(
            F.max_by("now", "version").alias("now"), F.max("version").alias("version"))
        landed = landed.unionByName(seen, allowMissingColumns=True)
    # Known versions have no load time, and nulls come first.
    ordered = Window.partitionBy("match_id").orderBy(*_ORDER)
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    compared = landed.withColumn("before", F.lag("now").over(ordered))
    is_event = F.col("loaded_at").isNotNull() & ~F.col("now").eqNullSafe(F.col("before"))
    numbered = (compared.withColumn("is_event", is_event)
                .withColumn("version", (F.coalesce(F.first("version").over(so_far), F.lit(0))
                                        + F.count(F.when(F.col("is_event"), 1)).over(so_far)).cast("int")))
    return numbered.where("is_event").select(*_ORDER, "match_id", "version", "before", "now").unionByName(first)


def feed_rows(changes: DataFrame) -> DataFrame:
    """Events as users read them: which fields changed, and the scores before and after."""
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in _COMPARED]))
    none = F.array().cast("array<string>")
    return changes.select(
        "src_file", "line_no", "loaded_at", "match_id", "version",
        F.when(F.col("before").isNull(), none).otherwise(differing).alias("changed_fields"),
        F.col("before.home_score").alias("old_home_score"), F.col("before.away_score").alias("old_away_score"),
        F.col("now.home_score").alias("home_score"), F.col("now.away_score").alias("away_score"))


def start_match_change_feed(spark: SparkSession, rows: DataFrame, feed_folder: str, checkpoint_folder: str,
                            once: bool = False, processing_time: str = "1 minute") -> StreamingQuery:
    """Append the changes in a stream of match rows to the feed.

    ``rows`` has to bring files in the order of their load times, as
    :func:`matchday.streaming.match_stream.match_row_stream` does.
    """
    root = feed_folder.rstrip("/")
    events = VersionedTable(spark, f"{root}/events")
    known = NewestRows(events, f"{root}/last", "match_id", "version", ("now",))

    def append(batch: DataFrame, batch_id: int) -> None:
        events.write(match_changes(batch, known.rows(before=batch_id)), batch_id)
        known.committed(batch_id)

    return _start(rows.writeStream.foreachBatch(append), checkpoint_folder, once, processing_time)


def read_match_change_feed(spark: SparkSession, feed_folder: str) -> DataFrame:
    """All events so far; none if no match row has landed yet."""
    events = VersionedTable(spark, f"{feed_folder.rstrip('/')}/events")
    written = events.versions()
    if not written:
        return spark.createDataFrame([], EVENTS)
    return feed_rows(spark.read.parquet(*[events.path(v) for v in written]))


_SQL_FIELDS = ", ".join(f"'{c}': {c}" for c in _COMPARED)

# Reference SQL (DuckDB) for the feed over all landed rows at once.
MATCH_CHANGE_FEED_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER w AS i, lag({{{_SQL_FIELDS}}}) OVER w AS o, {{{_SQL_FIELDS}}} AS n
  FROM match_csv WHERE match_id IS NOT NULL AND match_id <> 'match_id'
  WINDOW w AS (PARTITION BY match_id ORDER BY loaded_at, src_file, line_no)),
e AS (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY i) AS version
      FROM r WHERE i = 1 OR n IS DISTINCT FROM o)
SELECT src_file, line_no, loaded_at, match_id, CAST(version AS INTEGER) AS version,
       CASE WHEN i = 1 THEN []::VARCHAR[] ELSE list_filter([
         {', '.join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in _COMPARED)}],
         lambda x: x IS NOT NULL) END AS changed_fields,
       o.home_score AS old_home_score, o.away_score AS old_away_score, home_score, away_score
FROM e
"""
