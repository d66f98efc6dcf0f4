"""Readers for the stored landing tables.

The landing tables are Parquet datasets named ``match_csv`` (match rows as
split from the landed CSV files, with their file, line and load time),
``team_csv`` (team rows as read from the quoted team CSV) and
``match_lines`` (raw lines of newly landed match files). Reading Parquet
lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MATCH_ROWS = "match_csv"
TEAM_ROWS = "team_csv"
LANDED_LINES = "match_lines"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def match_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw match rows: seven text fields plus src_file, line_no and loaded_at."""
    return read_table(spark, tables_dir, MATCH_ROWS)


def team_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team rows: team_id, name, city, league, coach."""
    return read_table(spark, tables_dir, TEAM_ROWS)


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of landed match files: src_file, line_no, line, loaded_at."""
    return read_table(spark, tables_dir, LANDED_LINES)
