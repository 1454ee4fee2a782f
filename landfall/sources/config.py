"""Configuration sources: landing rules read once when a job starts.

Rules are small, fixed-size tables, so they are the only rows that reach the
Spark driver; the jobs turn them into column expressions while planning.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.sources.tables import read_table


def read_jdbc(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Run a query against a JDBC database and return its rows.

    Filters written after this call are pushed to the database by Spark.
    """
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def lower_camel(name: str) -> str:
    """snake_case to lowerCamel: first word lower case, later words capitalised."""
    words = [w for w in name.split("_") if w]
    if not words:
        return name
    return words[0].lower() + "".join(w[:1].upper() + w[1:].lower() for w in words[1:])


def with_camel_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column from snake_case to lowerCamel case."""
    return df.toDF(*[lower_camel(c) for c in df.columns])


def routing_rules(spark: SparkSession, root: str) -> DataFrame:
    """The landing rules table: source topic, target table and column list per rule."""
    return read_table(spark, root, "routing_config")


def one_rule(rules: DataFrame, rule_id: int, id_column: str = "id") -> DataFrame:
    """The single rule with ``rule_id``; raises ``LookupError`` when there is none.

    The id is unique, so the result has exactly one row.
    """
    picked = rules.where(F.col(id_column) == F.lit(rule_id))
    if picked.isEmpty():
        raise LookupError(f"no routing rule with {id_column} = {rule_id}")
    return picked


def split_column_list(text: str) -> tuple[str, ...]:
    """Split a comma-separated column list without trimming names.

    Inner empty names are kept and trailing empty names dropped, as a Java
    ``String.split`` does; an empty list text gives one empty name.
    """
    if text == "":
        return ("",)
    parts = re.split(",", text)
    while parts and parts[-1] == "":
        parts.pop()
    return tuple(parts)
