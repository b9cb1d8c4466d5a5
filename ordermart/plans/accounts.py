"""People who hold several accounts, and what they are worth together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.plans.marts import loaded_lines, segment
from ordermart.session import materialized


def linked_accounts(dim_user: DataFrame, user_docs: DataFrame, fact: DataFrame) -> DataFrame:
    """Every account with its person: the lowest account reachable through shared
    emails and phones, and that person's orders and value.

    Emails compare in lower case and without surrounding white space, phones by
    their digits.  Blank ones and phones of zeros, as placeholders have, link
    nothing.
    """
    accounts = dim_user.select("user_id", "email", "phone").union(user_docs.where("id IS NOT NULL").select("id", "email", "phone"))
    email = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    contacts = (accounts.select("user_id", F.explode(F.array(
        F.struct(F.lit("email").alias("kind"), F.when(email != "", email).alias("value")),
        F.struct(F.lit("phone").alias("kind"), F.when(F.rlike(digits, F.lit("[1-9]")), digits).alias("value")))).alias("contact"))
        .select("user_id", "contact.*").where("value IS NOT NULL").distinct())
    # Each account is linked to the lowest one with its contact, not to all of them.
    lowest = contacts.groupBy("kind", "value").agg(F.min("user_id").alias("low"), F.max("user_id").alias("high")).where("low < high")
    links = contacts.join(lowest, ["kind", "value"]).select("user_id", "low")
    person = (accounts.select("user_id").distinct().join(reachable_minimum(links), "user_id", "left")
              .select("user_id", F.coalesce("low", "user_id").alias("person_id")))
    lines = loaded_lines(fact).join(person, "user_id")
    value = lines.groupBy("person_id").agg(F.countDistinct("order_id").alias("orders"), F.sum("revenue").cast("decimal(22,2)").alias("value"))
    people = person.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts")).join(value, "person_id", "left")
    orders = F.coalesce("orders", F.lit(0))
    return person.join(people, "person_id").select(
        "user_id", "person_id", "accounts", orders.alias("lifetime_orders"),
        F.coalesce("value", F.lit(0).cast("decimal(22,2)")).alias("lifetime_value"), segment(orders).alias("customer_segment"))


def reachable_minimum(links: DataFrame) -> DataFrame:
    """For links ``user_id, low`` with ``low <= user_id``: each linked account and the lowest it reaches.

    Every round points an account to the lowest neighbour of its neighbours, so
    distances shrink by half.  An account that many others point to is a
    minimum per group and one side of a join, never a list.
    """
    links, before = materialized(links.where("user_id <> low").distinct(), "account-links"), None
    while True:
        # An account's lowest neighbour becomes a neighbour of all its other neighbours.
        best = links.groupBy("user_id").agg(F.min("low").alias("best"))
        others = links.join(best, "user_id").where("low <> best").select(F.col("low").alias("user_id"), F.col("best").alias("low"))
        hooked = best.select("user_id", F.col("best").alias("low")).union(others)
        # An account whose lowest neighbour points further down follows it.
        further = best.select(F.col("user_id").alias("low"), F.col("best").alias("next"))
        links = materialized(hooked.join(further, "low", "left").select("user_id", F.coalesce("next", "low").alias("low")).distinct(), "account-links")
        state = links.agg(F.count(F.lit(1)), F.count_distinct("user_id"), F.sum(F.col("low").cast("decimal(38,0)"))).first()
        if state == before and state[0] == state[1]:
            return links
        before = state
