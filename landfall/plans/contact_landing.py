"""Contact topic landing: JSON messages to caret-delimited lines per routing rule.

The flagship job reads the landing rule once, parses each message once, turns
it into a line for the rule's table and event day, quarantines what cannot
land, and writes text folders partitioned by table and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from landfall.functions import json as J
from landfall.functions.text import utf8_length
from landfall.functions.time import CHINA_ZONE, local_text_of, utc_hour
from landfall.operators.landing import LandingRule, land_all, rules_from
from landfall.session import prepare, scratch_path
from landfall.sinks.files import read_routed_text, write_routed_text
from landfall.sinks.sized_files import write_sized_text
from landfall.sources.config import one_rule, routing_rules, with_camel_case_columns
from landfall.sources.tables import read_messages

CONTACT_TOPIC = "contact_info"
ACTIVITY_TOPIC = "promo_activity"
FLAGSHIP_RULE = 1
ENVELOPE = ("partition_id", "record_offset", "record_key", "record_value", "record_ts")


def contact_rules(spark: SparkSession, root: str, rule_id: int | None = None) -> list[LandingRule]:
    """Landing rules for the contact topic: one rule by id, or every rule of the topic."""
    rules = routing_rules(spark, root)
    if rule_id is not None:
        return rules_from(one_rule(rules, rule_id))
    return rules_from(rules.where(F.col("source_table") == CONTACT_TOPIC))


def landed_contacts(
    spark: SparkSession,
    root: str,
    rules: list[LandingRule],
    zone: str = CHINA_ZONE,
    extra: tuple[str, ...] = (),
    replace_separator: bool = False,
) -> DataFrame:
    """Every contact record under every rule, deduplicated by source position.

    The line is built before deduplication so the shuffle carries lines, not
    whole messages. Rejected rows keep a reason and a null line.
    """
    prepare(spark)
    messages = read_messages(spark, root, "contact_msgs", ("partition_id", "record_offset", "record_value", *extra))
    return land_all(
        messages,
        rules,
        keep=("partition_id", "record_offset", *extra),
        overrides={"offset": F.col("record_offset").cast("string")},
        zone=zone,
        distinct_by=("partition_id", "record_offset"),
        replace_separator=replace_separator,
    )


def land_contacts_to(
    spark: SparkSession, root: str, rules: list[LandingRule], output: str, zone: str = CHINA_ZONE,
    replace_separator: bool = False,
) -> dict[str, int]:
    """Batch landing job: write the lines of ``rules`` under ``output``; return counts."""
    observed = Observation("landing")
    landed = landed_contacts(spark, root, rules, zone, replace_separator=replace_separator).observe(
        observed,
        F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("landed"),
        F.count(F.col("reject_reason")).alias("rejected"),
    )
    write_routed_text(landed.where(F.col("reject_reason").isNull()), output)
    return dict(observed.get)


def land_contact_json(spark: SparkSession, root: str) -> DataFrame:
    """Flagship landing job under routing rule 1, read back from the written folders."""
    output = scratch_path(spark, "land_contact_json")
    land_contacts_to(spark, root, contact_rules(spark, root, FLAGSHIP_RULE), output)
    return read_routed_text(spark, output)


def land_contacts_in_sized_files(spark: SparkSession, root: str, max_bytes: int = 1 << 20) -> DataFrame:
    """The flagship landing in files that roll over at ``max_bytes``, read back with each line's file name."""
    prepare(spark)
    output = scratch_path(spark, "land_contacts_in_sized_files")
    landed = landed_contacts(spark, root, contact_rules(spark, root, FLAGSHIP_RULE))
    write_sized_text(landed.where(F.col("reject_reason").isNull()), output, max_bytes, ("table_name", "dt"))
    files = spark.read.schema("line string, table_name string, dt string").text(output)
    return files.select("table_name", "dt", F.col("_metadata.file_name").alias("file"), "line")


def land_contact_all_rules(spark: SparkSession, root: str) -> DataFrame:
    """Fan the contact topic out to every rule that reads it, one table per rule."""
    output = scratch_path(spark, "land_contact_all_rules")
    land_contacts_to(spark, root, contact_rules(spark, root), output)
    return read_routed_text(spark, output)


def contact_rejects_of(spark: SparkSession, root: str, rule_id: int = FLAGSHIP_RULE,
                       keep: tuple[str, ...] = ("record_value",)) -> DataFrame:
    """Records that a rule cannot land, with the first reason that applies and the ``keep`` columns."""
    prepare(spark)
    rules = contact_rules(spark, root, rule_id)
    messages = read_messages(spark, root, "contact_msgs", tuple(dict.fromkeys(("partition_id", "record_offset", "record_value", *keep))))
    landed = land_all(messages, rules, keep=("partition_id", "record_offset", *keep),
                      overrides={"offset": F.col("record_offset").cast("string")})
    rejected = landed.where(F.col("reject_reason").isNotNull())
    return rejected.dropDuplicates(["partition_id", "record_offset"]).select(
        "partition_id", "record_offset", F.col("reject_reason").alias("reason"), *keep
    )


def contact_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine table of the flagship landing, written and read back."""
    output = scratch_path(spark, "contact_rejects")
    contact_rejects_of(spark, root).write.parquet(output)
    return spark.read.parquet(output)


def reject_counts_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly (UTC) count of quarantined contact records by reason."""
    rejects = contact_rejects_of(spark, root, keep=("record_ts",))
    return rejects.groupBy(utc_hour(F.col("record_ts")).alias("hour"), "reason").agg(F.count("*").alias("records"))


def landing_volume_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Lines and bytes (UTF-8 plus newline) per landed table and event day, all rules."""
    landed = landed_contacts(spark, root, contact_rules(spark, root)).where(F.col("reject_reason").isNull())
    return landed.groupBy("table_name", "dt").agg(
        F.count("*").alias("lines"), F.sum(utf8_length(F.col("line")) + 1).cast("bigint").alias("bytes")
    )


def late_contact_partitions(spark: SparkSession, root: str, zone: str = CHINA_ZONE) -> DataFrame:
    """Event-day partitions of the flagship landing that got lines after their day ended."""
    landed = landed_contacts(spark, root, contact_rules(spark, root, FLAGSHIP_RULE), zone, extra=("record_ts",))
    lines = landed.where(F.col("reject_reason").isNull())
    late = local_text_of(F.col("record_ts"), zone, "yyyyMMdd") > F.col("dt")
    per_partition = lines.groupBy("table_name", "dt").agg(
        F.count("*").alias("lines"),
        F.count(F.when(late, 1)).alias("late_lines"),
        F.max(F.when(late, F.col("record_ts"))).alias("last_arrival"),
    )
    return per_partition.where(F.col("late_lines") > 0)


def routing_column_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of contact records carrying a non-null value for each listed rule column."""
    prepare(spark)
    rules = contact_rules(spark, root)
    listed = [(r.rule_id, pos, name) for r in rules for pos, name in enumerate(r.columns, start=1)]
    names = sorted({name for _, _, name in listed})
    messages = read_messages(spark, root, "contact_msgs", ("partition_id", "record_offset", "record_value"))
    unique = messages.dropDuplicates(["partition_id", "record_offset"]).select("record_value")
    records = J.with_parsed_object(unique, "record_value").where(F.col("obj").isNotNull())
    presence = [
        F.count(F.lit(1)).alias("total"),
        *[
            (F.count(F.lit(1)) if n == "offset" else F.count(J.field_text(F.col("obj"), n))).alias(f"p{i}")
            for i, n in enumerate(names)
        ],
    ]
    counts = records.agg(*presence)
    index = {n: i for i, n in enumerate(names)}
    rows = F.array(*[
        F.struct(F.lit(rid).alias("rule_id"), F.lit(pos).alias("position"), F.lit(name).alias("column_name"),
                 F.col(f"p{index[name]}").alias("present"))
        for rid, pos, name in listed
    ])
    out = counts.select("total", F.inline(rows))
    return out.select(
        F.col("rule_id").cast("int"), F.col("position").cast("int"), "column_name", "present", "total",
        (F.col("present") / F.col("total")).alias("share"),
    )


def routing_rule_lookup(spark: SparkSession, root: str, rule_id: int = FLAGSHIP_RULE) -> DataFrame:
    """One landing rule by id with lowerCamel column names; fails when it does not exist."""
    return with_camel_case_columns(one_rule(routing_rules(spark, root), rule_id))



# Reference SQL of landing rule 1 with lowerCamel column names.
ROUTING_RULE_LOOKUP_SQL = """
SELECT id, source_table AS sourceTable, source_type AS sourceType, sink_table AS sinkTable,
       sink_type AS sinkType, sink_columns AS sinkColumns
FROM routing_config WHERE id = 1
"""
