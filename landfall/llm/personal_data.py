"""Find personal data: identifiers of known forms, and others that stand where known ones do.

E-mail and IP addresses, card and phone numbers of a strict form are the seeds.
The words around them become patterns. Patterns and the identifiers that they surround
form a graph: a pattern is trusted if nearly all identifiers that it surrounds are
known and of one kind, and then the others of fitting form become known too. A few
rounds of this find identifiers in unforeseen forms, such as phone numbers without
a country code or spelt-out e-mail addresses, without touching other numbers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from landfall.llm.arrow_text import slices
from landfall.session import scratch_path

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
ROUNDS = 3
#: Least share of one kind among the identifiers of a trusted pattern, at the lower end of a 95 % confidence interval.
LEAST_SHARE = 0.6

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_NUMBER = re.compile(r"(?<![^\W_])[0-9](?:[ ().\-/]{0,2}[0-9]){6,18}(?![^\W_])")
_HEX_GROUPS = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])")
_AT = re.compile(r" ?[\[({] ?at ?[\])}] ?| at |@", re.I)
_NAME_BEFORE = re.compile(r"[A-Za-z0-9._%+-]{1,64}$")
_HOST_AFTER = re.compile(r"[A-Za-z0-9-]{1,63}(?:(?: ?[\[({] ?dot ?[\])}] ?| dot |\.)[A-Za-z0-9-]{1,63}){1,8}", re.I)
_SPELT_DOT = re.compile(r" ?[\[({] ?dot ?[\])}] ?| dot ", re.I)
_TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

_SPANS = "array<struct<start: long, end: long, kind: int, fits: int, value: string, patterns: array<string>>>"
_SPAN_TYPE = pa.list_(pa.struct([
    ("start", pa.int64()), ("end", pa.int64()), ("kind", pa.int32()), ("fits", pa.int32()), ("value", pa.string()), ("patterns", pa.list_(pa.string())),
]))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def known_forms(text: str) -> Iterator[tuple[int, int, int, str]]:
    """Kind, start, end and value of every identifier of a strict form, by kind and place. Time grows with the length only."""
    free = 0
    for match in _DOMAIN.finditer(text):
        at = match.start()
        free = max(free, text.rfind("@", free, at) + 1)
        start = free + len(text[free:at].rstrip(_LOCAL))
        if start < at:
            free = match.end()
            yield EMAIL, start, free, text[start:free].lower()
    for match in _DOTTED.finditer(text):
        parts = match[0].split(".")
        if len(parts) == 4 and all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in parts):
            yield IP, *match.span(), match[0]
    for match in _DIGITS.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            yield CARD, *match.span(), digits
    for match in _PHONE.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0])
        if 8 <= len(digits) <= 15:
            yield PHONE, *match.span(), digits


def other_forms(text: str) -> Iterator[tuple[int, int, int, str]]:
    """Kinds (a bit each), start, end and value of what may be an identifier, judged by its form alone."""
    for match in _NUMBER.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0])
        yield (len(digits) <= 15) << PHONE | (len(digits) >= 12) << CARD, *match.span(), digits
    if text.count(":") > 1:
        for match in _HEX_GROUPS.finditer(text):
            yield 1 << IP, *match.span(), match[0].lower()
    for match in _AT.finditer(text):
        name = _NAME_BEFORE.search(text, max(0, match.start() - 64), match.start())
        host = _HOST_AFTER.match(text, match.end())
        if name and host:
            yield 1 << EMAIL, name.start(), host.end(), f"{name[0]}@{_SPELT_DOT.sub('.', host[0])}".lower()


def _patterns(text: str, start: int, end: int) -> list[str]:
    """The two and three words or signs before a span, and the one on each side of it."""
    before = ["^", "^", "^", *_TOKEN.findall(text[max(0, start - 80):start].lower())][-3:]
    after = [*_TOKEN.findall(text[end:end + 40].lower()), "$"][0]
    return [" ".join(before[1:]) + " _", " ".join(before) + " _", f"{before[2]} _ {after}"]


def _spans(text: str) -> list[tuple]:
    known = list(known_forms(text))
    spans = [(start, end, kind, 1 << kind, value, _patterns(text, start, end)) for kind, start, end, value in known]
    taken = sorted((start, end) for _, start, end, _ in known)
    free, place = 0, 0
    for start, end, fits, value in sorted((start, end, fits, value) for fits, start, end, value in other_forms(text)):
        while place < len(taken) and taken[place][0] < end:
            free, place = max(free, taken[place][1]), place + 1
        if start >= free:
            spans.append((start, end, None, fits, value, _patterns(text, start, end)))
            free = end
    return spans


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: identifiers of known kind, and what else may be one, with their patterns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            spans = [_spans(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, _SPAN_TYPE)], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, spans {_SPANS}")


def _fits(kind: Column) -> Column:
    return F.col("fits").bitwiseAND(F.call_function("shiftleft", F.lit(1), kind)) != 0


def trusted_patterns(links: DataFrame, known: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """``pattern`` and ``kind`` of the patterns that surround identifiers of one kind.

    ``links`` has ``pattern``, ``value`` and ``fits``, each pair once; ``known``
    has the ``value`` and ``kind`` of known identifiers. Those of other kinds
    and those that cannot be of this kind speak against a pattern. At least half of
    those that can be of this kind must be known.
    """
    counts = links.join(known, "value", "left").groupBy("pattern", "kind", "fits").agg(F.count("*").alias("n"))
    by_pattern = counts.groupBy("pattern").agg(
        *(F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(f"known_{k}") for k in range(len(KINDS))),
        *(F.sum(F.when(F.col("kind").isNull() & _fits(F.lit(k)), F.col("n")).otherwise(0)).alias(f"open_{k}") for k in range(len(KINDS))),
        F.sum("n").alias("n"),
    )
    best = F.greatest(*(F.struct(F.col(f"known_{k}").alias("known"), F.lit(k).alias("kind"), F.col(f"open_{k}").alias("open")) for k in range(len(KINDS))))
    judged = by_pattern.select("pattern", best.alias("best"), "n").select("pattern", "best.*", (F.col("n") - F.col("best.open")).alias("n"))
    share, z = F.col("known") / F.col("n"), 1.96
    lowest = (share + z * z / 2 / F.col("n") - z * F.sqrt((share * (1 - share) + z * z / 4 / F.col("n")) / F.col("n"))) / (1 + z * z / F.col("n"))
    return judged.filter((F.col("known") >= F.greatest("open", F.lit(1))) & (lowest >= least_share)).select("pattern", "kind")


def known_values(spans: DataFrame, rounds: int = ROUNDS, least_share: float = LEAST_SHARE) -> DataFrame:
    """``value`` and ``kind`` of all identifiers that are known after some rounds over the graph of patterns.

    ``spans`` has the fields of ``candidates``, a row each. A value found with two kinds has the first of them.
    """
    links = spans.select(F.explode("patterns").alias("pattern"), "value", "fits").distinct().checkpoint()
    known = spans.filter("kind IS NOT NULL").groupBy("value").agg(F.min("kind").alias("kind"))
    for _ in range(rounds):
        found = links.join(trusted_patterns(links, known, least_share), "pattern").filter(_fits(F.col("kind")))
        new = found.join(known, "value", "left_anti").groupBy("value").agg(F.min("kind").alias("kind"))
        known = known.union(new).checkpoint()
    return known


def _count(kind: int) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    text = F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(text, ",")


def personal_data(docs: DataFrame, rounds: int = ROUNDS, least_share: float = LEAST_SHARE) -> DataFrame:
    """``doc_id``, ``base`` and ``found`` for each document: spans of strict form, and those that their surroundings give away.

    Both are arrays of ``kind`` (a place in ``KINDS``), ``start`` and ``end`` in
    characters, in no fixed order. Found spans overlap no other span of either array. A null text is
    empty; rows that repeat an id keep a row each. Only ``doc_id`` and ``text`` are read.
    """
    path = scratch_path(docs.sparkSession, "identifiers")
    candidates(docs).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    spans = rows.select("row", F.inline("spans"))
    span = F.struct("kind", "start", "end")
    found = (
        spans.filter("kind IS NULL").drop("kind").join(known_values(spans.drop("row"), rounds, least_share), "value")
        .filter(_fits(F.col("kind"))).groupBy("row").agg(F.collect_list(span).alias("found"))
    )
    base = F.transform(F.filter("spans", lambda s: s["kind"].isNotNull()), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.select("row", "doc_id", base.alias("base")).join(found, "row", "left").select(
        "doc_id", "base", F.coalesce("found", F.filter("base", lambda s: F.lit(False))).alias("found")
    )


def document_identifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The identifiers of every document: counts and a digest of those of strict form, and the places of all."""
    spans = personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return spans.select(
        "doc_id",
        *(_count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.concat("base", "found")).alias("spans"),
    )
