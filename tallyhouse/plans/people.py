"""Telling people from registrations, where one person may have registered several times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import shared_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PHONE_DIGITS = 9


def email_key(email: Column) -> Column:
    """An address without outer white space and with small ASCII letters; NULL if blank."""
    trimmed = F.regexp_replace(email, r"^\s+|\s+$", "")
    return F.when(trimmed != "", F.translate(trimmed, UPPER, LOWER))


def phone_key(phone: Column) -> Column:
    """The last nine digits before an extension (``x``), however the number is written; NULL with fewer."""
    digits = F.regexp_replace(F.substring_index(phone, "x", 1), "[^0-9]", "")
    return F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS)))


def smallest_reachable(held: DataFrame, node: str, key: str) -> DataFrame:
    """``node`` and ``reached``: the smallest node that shared keys lead to, directly or through others.

    ``held`` has one row for each key of a node. In each turn a key takes the
    smallest value of its holders, and a node that of its keys; then it takes over
    what that smallest node has reached itself, so long chains shrink fast. Keys
    are only reduced to a minimum: their holders are never listed or paired.
    """
    shared_dir(held.sparkSession)
    held = held.select(node, key).distinct().checkpoint()
    # A key with one holder links nothing.
    shared = held.groupBy(key).agg(F.count("*").alias("holders")).where("holders > 1").select(key)
    links = held.join(shared, key).checkpoint()
    reached = held.select(node).distinct().withColumn("reached", F.col(node)).checkpoint()
    while True:
        least = links.join(reached, node).groupBy(key).agg(F.min("reached").alias("least"))
        found = links.join(least, key).groupBy(node).agg(F.min("least").alias("least"))
        found = reached.join(found, node, "left").select(node, F.col("reached").alias("before"), F.least("reached", "least").alias("reached"))
        further = reached.select(F.col(node).alias("reached"), F.col("reached").alias("further"))
        found = found.join(further, "reached").select(node, "before", F.least("reached", "further").alias("reached")).checkpoint()
        reached = found.select(node, "reached")
        if found.where("before <> reached").isEmpty():
            return reached


def match_people(registrations: DataFrame) -> DataFrame:
    """The person behind each registration: ``registration_id``, ``person_id``, ``registrations``.

    Registrations match by id, by email address, or by phone number and date of
    birth together. Matches chain. ``person_id`` is the smallest id of the person's
    registrations, and ``registrations`` how many ids there are. Missing values
    match nothing, and rows without an id are left out.
    """
    email, phone = email_key(F.col("email_address")), phone_key(F.col("phone_number"))
    keys = F.array(
        F.concat(F.lit("id "), "registration_id"),
        F.concat(F.lit("email "), email),
        F.concat(F.lit("phone "), phone, F.lit(" "), F.col("date_of_birth").cast("string")),
    )
    held = registrations.where(F.col("registration_id").isNotNull()).select("registration_id", F.explode(keys).alias("key"))
    people = smallest_reachable(held.where(F.col("key").isNotNull()), "registration_id", "key")
    sizes = people.groupBy("reached").agg(F.count("*").alias("registrations"))
    return people.join(sizes, "reached").select("registration_id", F.col("reached").alias("person_id"), "registrations")
