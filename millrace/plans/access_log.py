"""Load-balancer access logs: parsing, API traffic share and client analysis.

Lines are split on single spaces, so repeated spaces give empty fields; field 12 is the
requested URL.  Every count keeps repeated and malformed lines.  Aggregations are
partial on the map side, so the client that sends a tenth of all lines is combined
locally before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import field_at, percent, stem, url_resource
from millrace.operators.relational import share_of_total, top_n, with_total
from millrace.operators.sequences import shortest_cover
from millrace.operators.sketches import approx_distinct
from millrace.session import fresh_path
from millrace.sources.files import read_table
from millrace.sources.sinks import write_split

URL_FIELD = 12
MIN_REQUEST_FIELDS = 13
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"

PARSED_COLUMNS = (
    "ts",
    "client_ip",
    "client_port",
    "request_seconds",
    "backend_seconds",
    "response_seconds",
    "elb_status",
    "backend_status",
    "received_bytes",
    "sent_bytes",
    "method",
    "url",
    "protocol",
)


def load_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def _f(i: int) -> Column:
    return field_at("value", " ", i)


def _blank_to_null(c: Column) -> Column:
    return F.when((c == "-") | (c == ""), F.lit(None)).otherwise(c)


def client_ip(field: Column) -> Column:
    """``ip:port`` up to its last ``:`` (the whole field when it has no ``:``)."""
    port = F.substring_index(field, ":", -1)
    return F.when(F.instr(field, ":") > 0, field.substr(F.lit(1), F.length(field) - F.length(port) - 1)).otherwise(field)


def _client_port(field: Column) -> Column:
    return F.when(F.instr(field, ":") > 0, F.substring_index(field, ":", -1))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed request records for every line, plus ``accepted`` (at least 13 fields) and the text of shorter lines."""
    # The generator keeps the optimizer from splitting the line again for every field.
    split = F.struct(F.col("value"), F.split("value", " ").alias("_fields"))
    lines = lines.select(F.inline(F.array(split)))
    accepted = F.size("_fields") >= MIN_REQUEST_FIELDS
    field = lambda i: F.get("_fields", F.lit(i))
    f2 = _blank_to_null(field(2))
    return lines.select(
        F.try_to_timestamp(_blank_to_null(field(0)), F.lit(TIMESTAMP_FORMAT)).alias("ts"),
        _blank_to_null(client_ip(f2)).alias("client_ip"),
        _blank_to_null(_client_port(f2)).try_cast("int").alias("client_port"),
        _blank_to_null(field(4)).try_cast("double").alias("request_seconds"),
        _blank_to_null(field(5)).try_cast("double").alias("backend_seconds"),
        _blank_to_null(field(6)).try_cast("double").alias("response_seconds"),
        _blank_to_null(field(7)).try_cast("int").alias("elb_status"),
        _blank_to_null(field(8)).try_cast("int").alias("backend_status"),
        _blank_to_null(field(9)).try_cast("bigint").alias("received_bytes"),
        _blank_to_null(field(10)).try_cast("bigint").alias("sent_bytes"),
        _blank_to_null(F.regexp_replace(field(11), '^"', "")).alias("method"),
        _blank_to_null(field(12)).alias("url"),
        _blank_to_null(F.regexp_replace(field(13), '"$', "")).alias("protocol"),
        accepted.alias("accepted"),
        F.when(~accepted, F.col("value")).alias("line"),
    )


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Typed request records of lines that hold a request (at least 13 fields)."""
    return parse_lines(lines).where("accepted").select(*PARSED_COLUMNS)


def short_lines(lines: DataFrame) -> DataFrame:
    """Lines too short to hold a request, with their text."""
    n = F.size(F.split(F.col("value"), " "))
    return lines.where(n < MIN_REQUEST_FIELDS).select(F.col("value").alias("line"))


def url_resources(lines: DataFrame) -> DataFrame:
    """Every line with its URL, resource, stem and whether the URL has a query string."""
    url = _f(URL_FIELD)
    res = url_resource(url)
    return lines.select(
        F.col("value").alias("line"),
        url.alias("url"),
        res.alias("resource"),
        stem(res).alias("stem"),
        url.contains("?").alias("has_query"),
    )


def endpoint_share(lines: DataFrame) -> DataFrame:
    """API traffic share: per resource of URLs with a query string, line count and
    percentage of *all* lines (shares may sum to less than 100), largest share first."""
    url = _f(URL_FIELD)
    shared = share_of_total(lines, url_resource(url), where=url.contains("?"), key_name="resource")
    out = shared.select("resource", stem("resource").alias("method"), "count", "percentage")
    return out.orderBy(F.col("percentage").desc(), F.col("resource").asc())


def log_day(first_field: Column) -> Column:
    """UTC date of the first ten characters of the timestamp field; NULL if not a date."""
    return F.try_to_date(F.substring(first_field, 1, 10), "yyyy-MM-dd")


def endpoint_share_by_day(lines: DataFrame) -> DataFrame:
    """Daily traffic share: per (day, resource), line count and percentage of that day's lines.
    Late lines count under their own timestamp's day."""
    url = _f(URL_FIELD)
    dated = lines.select("value", log_day(_f(0)).alias("day"))
    shared = share_of_total(
        dated, url_resource(url), where=url.contains("?"), key_name="resource", partition_by=["day"]
    )
    return shared.select("day", "resource", stem("resource").alias("method"), "count", "percentage")


def status_code_counts(lines: DataFrame) -> DataFrame:
    """Lines per load-balancer status text (field 7; NULL for shorter lines)."""
    return lines.groupBy(_f(7).alias("status")).agg(F.count(F.lit(1)).alias("count"))


def top_clients(lines: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` client addresses with the most lines, ties by address."""
    ip = client_ip(_f(2))
    counts = lines.where(_f(2).isNotNull()).groupBy(ip.alias("client_ip")).agg(F.count(F.lit(1)).alias("requests"))
    return top_n(counts, n, [F.col("requests").desc(), F.col("client_ip").asc()])


def http_method_counts(lines: DataFrame) -> DataFrame:
    """Lines per HTTP verb (NULL when absent or ``-``), with the share of all lines."""
    stripped = F.regexp_replace(_f(11), '^"', "")
    verb = F.when(stripped != "-", stripped)  # NULL when absent or '-'; an empty verb stays ''
    grouped = lines.groupBy(verb.alias("verb")).agg(F.count(F.lit(1)).alias("count"))
    return with_total(grouped, "count").select("verb", "count", percent("count", "total").alias("percentage"))


def approx_distinct_clients_per_resource(lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per resource with a query string, an estimate of its distinct client addresses.

    See ``millrace.operators.sketches.approx_distinct``: mergeable HLL sketches, exact
    for small groups and about 0.8% relative standard error for large ones.
    """
    url = _f(URL_FIELD)
    return (
        lines.where(url.contains("?"))
        .groupBy(url_resource(url).alias("resource"))
        .agg(approx_distinct(client_ip(_f(2)), lg_k).alias("approx_clients"))
    )


def shortest_cover_client_resources(lines: DataFrame) -> DataFrame:
    """Per client address, the fewest consecutive requests touching every resource it requested.

    Requests are ordered by the timestamp text and then the whole line; range
    partitioning on that order cuts a busy client (or a burst of identical lines) into
    many order-preserving buckets.
    """
    url = _f(URL_FIELD)
    staged = lines.where(url.isNotNull()).select(
        client_ip(_f(2)).alias("client_ip"),
        url_resource(url).alias("resource"),
        _f(0).alias("_t"),
        F.col("value").alias("_line"),
    )
    return shortest_cover(
        staged,
        key="client_ip",
        order_cols=[F.col("_t"), F.col("_line")],
        symbol="resource",
    )


def endpoint_error_rates(lines: DataFrame) -> DataFrame:
    """Per requested resource: parsed requests, those the balancer answered with a 4xx or
    a 5xx status, and the percentage of each (half up, 2 places)."""
    parsed = parse_access_log(lines).where(F.col("url").isNotNull())
    status = F.col("elb_status")
    per = parsed.groupBy(url_resource(F.col("url")).alias("resource")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(status.between(400, 499), 1)).alias("client_errors"),
        F.count(F.when(status.between(500, 599), 1)).alias("server_errors"),
    )
    return per.select(
        "resource",
        "requests",
        "client_errors",
        "server_errors",
        percent(F.col("client_errors"), F.col("requests")).alias("client_error_percent"),
        percent(F.col("server_errors"), F.col("requests")).alias("server_error_percent"),
    )


def endpoint_latency_percentiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per resource, the number of timed requests and the approximate 50th, 95th and 99th
    percentiles of their total processing time (request + backend + response seconds).

    Requests where the balancer could not time a stage log ``-1`` (or ``-``); they are
    left out.  ``percentile_approx`` keeps a mergeable quantile summary per group and
    task (rank error about ``1 / accuracy``), so a busy resource costs bounded memory.
    """
    parsed = parse_access_log(lines)
    total = F.col("request_seconds") + F.col("backend_seconds") + F.col("response_seconds")
    timed = parsed.where(
        F.col("url").isNotNull()
        & (F.col("request_seconds") >= 0)
        & (F.col("backend_seconds") >= 0)
        & (F.col("response_seconds") >= 0)
    ).select(url_resource(F.col("url")).alias("resource"), total.alias("seconds"))
    q = F.percentile_approx("seconds", [0.5, 0.95, 0.99], accuracy)
    return timed.groupBy("resource").agg(F.count(F.lit(1)).alias("requests"), q.alias("_q")).select(
        "resource", "requests", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p95_seconds"),
        F.col("_q")[2].alias("p99_seconds"),
    )


# ---------------------------------------------------------------- jobs over a data folder


def parse_access_log_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse the log in one pass into accepted request records and a quarantine of short
    lines (both written), and return the accepted records."""
    out = output_dir or fresh_path(spark, "access_log", "parsed")
    parsed = parse_lines(load_access_log(spark, data_dir))
    accepted, _ = write_split(parsed, "accepted", out)
    return accepted.select(*PARSED_COLUMNS)


def url_resources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return url_resources(load_access_log(spark, data_dir))


def endpoint_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return endpoint_share(load_access_log(spark, data_dir))


def endpoint_share_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return endpoint_share_by_day(load_access_log(spark, data_dir))


def status_code_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_code_counts(load_access_log(spark, data_dir))


def top_clients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_clients(load_access_log(spark, data_dir))


def http_method_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return http_method_counts(load_access_log(spark, data_dir))


def approx_distinct_clients_per_resource_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_clients_per_resource(load_access_log(spark, data_dir))


def shortest_cover_client_resources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shortest_cover_client_resources(load_access_log(spark, data_dir))


def endpoint_latency_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return endpoint_latency_percentiles(load_access_log(spark, data_dir))


def endpoint_error_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return endpoint_error_rates(load_access_log(spark, data_dir))
