"""People registered twice.

Records that share an e-mail address or a phone number are compared by name,
contacts and home branch.  How much each agreement or difference says is learned
from all compared pairs, without labels: the pairs are taken as a mixture of one
person's records and of different people who share a contact, such as a family,
and the shares of both are fitted to the counted patterns of agreement.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import digits_only
from shelfmark.sources.storage import shared_dir

FIELDS = ("last_name", "first_name", "email", "phone", "branch")
AGREE, NEAR, DIFFER, MISSING = 3, 2, 1, 0
# Where the fit starts, and what it keeps to when there are few pairs.  Different
# people are compared for a contact they share, so they often share more.
SAME_PERSON = {AGREE: 0.8, NEAR: 0.15, DIFFER: 0.05}
OTHER_PEOPLE = {AGREE: 0.7, NEAR: 0.1, DIFFER: 0.2}
OTHER_FIRST_NAMES = {AGREE: 0.1, NEAR: 0.1, DIFFER: 0.8}


def _names(text: str, part: int) -> Column:
    return F.coalesce(F.trim(F.get(F.split(F.lower(text), ",", 2), part)), F.lit(""))


def contact_records(patrons: DataFrame) -> DataFrame:
    """Names, contacts and branch of each patron in comparable form."""
    phones = F.array(*[F.nullif(digits_only(f"phone_voice{i}"), F.lit("")) for i in (1, 2, 3)])
    return patrons.select(
        "patron_id", _names("patron_full_name", 0).alias("last_name"), _names("patron_full_name", 1).alias("first_name"),
        F.nullif(F.lower(F.trim("email_address")), F.lit("")).alias("email"), F.array_distinct(F.array_compact(phones)).alias("phones"),
        F.col("organization_id").alias("branch"))


def _compare_names(a: str, b: str) -> Column:
    """Near names differ in up to a fifth of their letters or at the end."""
    near = (F.col(a).startswith(F.col(b)) | F.col(b).startswith(F.col(a))
            | (F.levenshtein(a, b) * 5 <= F.greatest(F.char_length(a), F.char_length(b))))
    return (F.when((F.col(a) == "") | (F.col(b) == ""), MISSING).when(F.col(a) == F.col(b), AGREE)
            .when(near, NEAR).otherwise(DIFFER))


def compared_pairs(patrons: DataFrame, common: int = 50) -> DataFrame:
    """Pairs of patrons who share a contact and the first letter of the first
    name, with how far each field agrees.

    A contact of more than ``common`` patrons, such as a library's own number,
    says little; there only patrons with equal last names are compared, so that
    no contact brings a large group together.
    """
    records = contact_records(patrons)
    contacts = records.withColumn("contact", F.explode(F.array_compact(F.array_append("phones", F.col("email")))))
    frequent = (contacts.groupBy("contact").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > common)
                .select("contact", F.lit(True).alias("frequent")))
    keyed = contacts.join(frequent, "contact", "left").withColumn(
        "name_key", F.concat(F.substring("first_name", 1, 1), F.lit(","), F.when(F.col("frequent"), F.col("last_name")).otherwise("")))
    one, two = (keyed.select("contact", "name_key", *[F.col(c).alias(f"{c}_{i}") for c in records.columns]) for i in (1, 2))
    equal = lambda c: F.when(F.col(f"{c}_1").isNull() | F.col(f"{c}_2").isNull(), MISSING).when(
        F.col(f"{c}_1") == F.col(f"{c}_2"), AGREE).otherwise(DIFFER)
    phone = (F.when((F.size("phones_1") == 0) | (F.size("phones_2") == 0), MISSING)
             .when(F.arrays_overlap("phones_1", "phones_2"), AGREE).otherwise(DIFFER))
    levels = {"last_name": _compare_names("last_name_1", "last_name_2"), "first_name": _compare_names("first_name_1", "first_name_2"),
              "email": equal("email"), "phone": phone, "branch": equal("branch")}
    return (one.join(two, ["contact", "name_key"]).where(F.col("patron_id_1") < F.col("patron_id_2"))
            .groupBy("patron_id_1", "patron_id_2").agg(*[F.max(levels[f]).alias(f) for f in FIELDS]))


def _fitted(start: dict, patterns: dict, weight: Callable[[tuple], float], prior: float) -> dict:
    """Share of each level in its field, over pairs that count by ``weight``."""
    counts = {key: prior * p for key, p in start.items()}
    for pattern, n in patterns.items():
        for key in zip(FIELDS, pattern):
            if key in counts:
                counts[key] += n * weight(pattern)
    totals = {f: sum(n for (field, _), n in counts.items() if field == f) for f in FIELDS}
    return {key: n / totals[key[0]] for key, n in counts.items()}


def match_probabilities(patterns: dict[tuple[int, ...], int], rounds: int = 100, prior: float = 10.0) -> dict[tuple[int, ...], float]:
    """Chance that a pair with a pattern of agreement is one person, fitted to
    the number of pairs per pattern by expectation maximisation.  The starting
    shares count as much as ``prior`` pairs."""
    start = [{(f, level): p for f in FIELDS for level, p in SAME_PERSON.items()},
             {(f, level): p for f in FIELDS for level, p in (OTHER_FIRST_NAMES if f == "first_name" else OTHER_PEOPLE).items()}]
    same, other = start
    share, found = 0.5, {}
    for _ in range(rounds):
        for pattern in patterns:
            yes, no = share, 1 - share
            for key in zip(FIELDS, pattern):
                yes, no = yes * same.get(key, 1.0), no * other.get(key, 1.0)
            found[pattern] = yes / (yes + no)
        same, other = (_fitted(begin, patterns, weight, prior) for begin, weight in zip(start, (found.get, lambda p: 1 - found[p])))
        total = sum(patterns.values())
        share = (prior / 2 + sum(n * found[p] for p, n in patterns.items())) / (prior + total)
    return found


def duplicate_patrons(patrons: DataFrame, least: float = 0.5) -> DataFrame:
    """``(patron_id_1, patron_id_2, probability)`` of pairs of records that are
    probably one person.  Only the counts of the agreement patterns, a few
    hundred at most, reach the driver."""
    spark = patrons.sparkSession
    stored = f"{shared_dir(spark, 'patron_pairs')}/{uuid.uuid4().hex}"
    pairs = compared_pairs(patrons)
    pairs.write.parquet(stored)
    pairs = spark.read.schema(pairs.schema).parquet(stored)
    patterns = {tuple(r[:len(FIELDS)]): r["count"] for r in pairs.groupBy(*FIELDS).count().collect()}
    scores = [(*pattern, p) for pattern, p in match_probabilities(patterns).items() if p >= least]
    scored = spark.createDataFrame(scores, ", ".join(f"{f} int" for f in FIELDS) + ", probability double")
    return pairs.join(scored, list(FIELDS)).select("patron_id_1", "patron_id_2", "probability")
