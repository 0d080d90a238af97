"""Customers entered more than once under different keys."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions import full_name
from spokewise.operators.components import connected_components


def _plain(names: pa.Array) -> pa.Array:
    """Composed Unicode in lower case, with single blanks inside and none around."""
    compose = lambda text: unicodedata.normalize("NFC", text)
    return pa.array((None if (name := n.as_py()) is None else " ".join(compose(compose(name).lower()).split()) for n in names), pa.string())


def customer_identities(customers: DataFrame) -> DataFrame:
    """``customer_key``, the ``person_key`` that all rows of a person share, and the number of these rows.

    Two rows are the same person if their birth dates are equal and their full names
    differ by at most one character inserted, deleted or replaced, directly or over
    further rows. ``person_key`` is the person's largest customer_key. A row without
    a first or last name, or without a birth date, is a person of its own.

    Names that differ by one character are equal once the right character is left
    out of one or both. So only names that share such a form are compared. There are
    as many forms as letters, so they are grouped as hashes, without the names.
    """
    rows = customers.select("customer_key", "birth_date", F.arrow_udf(_plain, "string")(full_name()).alias("name"))
    people = rows.where("name is not null and birth_date is not null").groupBy("birth_date", "name").agg(F.max("customer_key").alias("key"))
    without = F.transform(F.sequence(F.lit(1), F.char_length("name")), lambda k: F.concat(F.substring("name", F.lit(1), k - 1), F.substring("name", k + 1, F.char_length("name"))))
    forms = F.array_distinct(F.concat(F.array("name"), F.when(F.char_length("name") > 0, without).otherwise(F.array())))
    keyed = people.select("key", F.explode(F.transform(forms, lambda form: F.xxhash64("birth_date", form))).alias("form"))
    alike = keyed.groupBy("form").agg(F.sort_array(F.collect_set("key")).alias("keys")).where(F.size("keys") > 1)
    pairs = alike.select("keys", F.explode("keys").alias("key")).select("key", F.explode("keys").alias("other_key")).where("key < other_key").distinct()
    other = people.select(F.col("key").alias("other_key"), F.col("birth_date").alias("other_date"), F.col("name").alias("other_name"))
    close = pairs.join(people, "key").join(other, "other_key").where("birth_date = other_date").where(F.levenshtein("name", "other_name") <= 1)
    # The largest key of a person is the smallest one with its sign turned.
    roots = connected_components(close.select((-F.col("key")).alias("a"), (-F.col("other_key")).alias("b")))
    named = people.join(roots.select((-F.col("node")).alias("key"), (-F.col("root")).alias("person")), "key", "left").select("birth_date", "name", F.coalesce("person", "key").alias("person_key"))
    found = rows.join(named, ["birth_date", "name"], "left").select("customer_key", F.coalesce("person_key", "customer_key").alias("person_key"))
    sizes = found.groupBy("person_key").agg(F.count("*").alias("record_count"))
    return found.join(sizes, "person_key").select("customer_key", "person_key", "record_count")
