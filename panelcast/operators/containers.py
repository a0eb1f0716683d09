"""Container telemetry: usage from raw stats documents and the container inventory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _get(v: Column, path: str, typ: str = "bigint") -> Column:
    return F.try_variant_get(v, path, typ)


def usage_columns(stats: Column, running: Column) -> list[Column]:
    """CPU %, memory MB and memory % from a stats JSON document.

    Missing counters count as 0, a missing CPU count or memory limit as 1. A container that is not
    running reports zeros; a NULL or unparseable document gives NULLs.
    """
    v = F.try_parse_json(stats)
    z = lambda c: F.coalesce(c, F.lit(0))
    cpu_delta = z(_get(v, "$.cpu_stats.cpu_usage.total_usage")) - z(_get(v, "$.precpu_stats.cpu_usage.total_usage"))
    sys_delta = z(_get(v, "$.cpu_stats.system_cpu_usage")) - z(_get(v, "$.precpu_stats.system_cpu_usage"))
    cpus = F.coalesce(_get(v, "$.cpu_stats.online_cpus"), F.lit(1))
    cpu = F.when((cpu_delta > 0) & (sys_delta > 0), cpu_delta / sys_delta * cpus * F.lit(100.0)).otherwise(F.lit(0.0))
    usage = z(_get(v, "$.memory_stats.usage"))
    limit = F.coalesce(_get(v, "$.memory_stats.limit"), F.lit(1))
    mem_mb = usage / F.lit(1048576.0)
    mem_pct = F.when(limit > 0, usage / limit * F.lit(100.0)).otherwise(F.lit(0.0))
    ok = v.isNotNull()
    out = []
    for name, x in (("cpu_pct", cpu), ("mem_mb", mem_mb), ("mem_pct", mem_pct)):
        out.append(F.when(~running, F.lit(0.0)).when(ok, x).alias(name))
    return out


def _fmt(c: str, suffix: str) -> Column:
    return F.when(F.col(c).isNull(), F.lit("N/A")).otherwise(
        F.concat(F.expr(f"format_number({c}, '0.0')"), F.lit(suffix))
    )


def container_usage(samples: DataFrame, containers: DataFrame) -> DataFrame:
    """Usage per distinct (container, sample time), with one-decimal texts."""
    s = samples.groupBy("container_id", "sampled_at").agg(F.max("stats").alias("stats"))
    j = s.join(containers.select("container_id", "status"), "container_id", "inner")
    running = F.col("status") == "running"
    u = j.select("container_id", "sampled_at", *usage_columns(F.col("stats"), running))
    return u.select(
        "*", _fmt("cpu_pct", "%").alias("cpu_text"), _fmt("mem_mb", " MB").alias("mem_text"),
        _fmt("mem_pct", "%").alias("mem_pct_text"),
    )


def container_inventory(containers: DataFrame) -> DataFrame:
    """Name, upper-case status, image label and bound ports per container."""
    tags = F.col("image_tags")
    iid = F.col("image_id")
    image = (
        F.when(F.size(tags) > 0, F.element_at(tags, 1))
        .when(F.col("short_id").isNotNull(), F.col("short_id"))
        .when(iid.startswith("sha256:"), F.substring(iid, 8, 12))
        .when(iid.isNotNull(), iid)
        .otherwise(F.lit("Unknown"))
    )
    bound = F.filter(F.col("ports"), lambda p: F.size(p["host_bindings"]) > 0)
    listed = F.array_join(
        F.transform(bound, lambda p: F.concat(p["container_port"], F.lit("->"), p["host_bindings"][0]["host_port"])), ", "
    )
    ports = F.when(F.col("ports").isNull() | (F.size(F.col("ports")) == 0), F.lit("None")).otherwise(listed)
    return containers.select("container_id", "name", F.upper("status").alias("status"), image.alias("image"),
                             ports.alias("ports"))
