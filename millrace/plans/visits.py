"""What clients do over time: sessions and buying steps from the access log, returning members.

Requests are merged per client and half hour, or per client and month, before anything is
put in order, so a client that sends a tenth of all lines is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.text import percent, real_date, stem, url_resource
from millrace.plans.access_log import load_access_log, parse_access_log
from millrace.sources.files import read_table
from millrace.sources.sinks import materialize

SESSION_GAP_SECONDS = 30 * 60
BUYING_STEPS = ("product", "cart", "checkout", "payment")


def client_sessions(requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Requests of a client with no more than ``gap_seconds`` between two of them.

    Time is cut into slots as long as the gap.  Requests in one slot always belong together,
    so each slot becomes one row per client and resource first, and only these are chained.
    """
    used = requests.where(F.col("ts").isNotNull() & F.col("client_ip").isNotNull())
    slot = F.floor(F.unix_micros("ts") / (gap_seconds * 1_000_000)).alias("slot")
    slots = materialize(
        used.groupBy("client_ip", slot, url_resource("url").alias("resource")).agg(
            F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("requests"), F.sum("sent_bytes").alias("bytes")
        ),
        "request_slots",
    )
    in_order = Window.partitionBy("client_ip").orderBy("slot")
    whole = slots.groupBy("client_ip", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = whole.select("client_ip", "slot", F.when(F.coalesce(silence > gap_seconds * 1_000_000, F.lit(True)), F.col("first")).alias("start"))
    started = F.last("start", ignorenulls=True).over(in_order).alias("started_at")
    pieces = slots.join(starts.select("client_ip", "slot", started), ["client_ip", "slot"])
    per_resource = pieces.groupBy("client_ip", "started_at", "resource").agg(
        F.max("last").alias("last"), F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes")
    )
    return per_resource.groupBy("client_ip", "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("requests").alias("requests"), F.count("resource").alias("resources"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("sent_bytes"),
    )


def checkout_funnel(requests: DataFrame, steps: tuple[str, ...] = BUYING_STEPS) -> DataFrame:
    """Clients that took the first, the first two, ... of ``steps`` in this order, per calendar month (UTC).

    A client is at a step as soon as its earliest request for it after the step before.
    """
    word = F.lower(stem(url_resource("url")))
    month = F.date_format(F.to_utc_timestamp("ts", F.current_timezone()), "yyyy-MM").alias("month")
    asked = requests.where(F.col("ts").isNotNull() & F.col("client_ip").isNotNull()).select("client_ip", month, "ts", word.alias("word"))
    taken = materialize(asked.where(F.col("word").isin(*steps)), "buying_steps")
    reached, counts = None, []
    for number, step in enumerate(steps, 1):
        here = taken.where(F.col("word") == step)
        if reached is not None:
            here = here.join(reached, ["client_ip", "month"]).where("ts > at")
        reached = here.groupBy("client_ip", "month").agg(F.min("ts").alias("at"))
        counts.append(reached.groupBy("month").agg(F.count("*").alias("clients")).withColumn("step", F.lit(number)))
    months = counts[0].select("month", F.col("clients").alias("of"))
    every = months.select("month", "of", F.posexplode(F.array(*map(F.lit, steps))).alias("step", "resource")).withColumn("step", F.col("step") + 1)
    clients = F.coalesce("clients", F.lit(0))
    return every.join(reduce(DataFrame.unionByName, counts), ["month", "step"], "left").select(
        "month", "step", "resource", clients.alias("clients"), percent(clients, "of").alias("percent_of_first")
    )


def visit_retention(members: DataFrame, visits: DataFrame) -> DataFrame:
    """Per month of first visit: the members who visited again so many months later, and their share.

    Visits are reduced to one row per member and month first.
    """
    day = real_date("visited_on")
    month = (12 * F.year(day) + F.month(day) - 1).alias("month")
    active = visits.join(members.select(F.col("id").alias("user_id")), "user_id", "left_semi").where(day.isNotNull()).select("user_id", month).distinct()
    first = F.min("month").over(Window.partitionBy("user_id"))
    counts = active.select(first.alias("first"), (F.col("month") - first).alias("months_later")).groupBy("first", "months_later").agg(
        F.count("*").alias("active_members")
    )
    # All members of a cohort were there in its first month.
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_members"))).over(Window.partitionBy("first"))
    cohort = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return counts.select(cohort.alias("cohort_month"), "months_later", "active_members", percent("active_members", size).alias("retention_percent"))


def client_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_sessions(parse_access_log(load_access_log(spark, data_dir)))


def checkout_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkout_funnel(parse_access_log(load_access_log(spark, data_dir)))


def visit_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return visit_retention(read_table(spark, data_dir, "members"), read_table(spark, data_dir, "site_visits"))
