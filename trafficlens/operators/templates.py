"""Path templates: routes such as ``/catalog/*``, found from the paths themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens import schema as S
from trafficlens.functions.columns import ERROR_STATUS, is_error
from trafficlens.session import join_small, reliable_checkpoint

WILDCARD = "*"


def path_templates(paths: DataFrame, limit: int = 20) -> DataFrame:
    """``(path, template)`` of distinct non-NULL ``paths``.

    Templates grow from the left, segment by segment.  A segment becomes ``*`` if more than ``limit``
    different ones follow the same template; empty segments stay and don't count.  All
    paths of a level are looked at together.  Where no more than ``limit`` paths share a template so far, no
    wildcard can follow, so those paths are done, and only crowded branches go on.
    """
    done = []
    segments = F.split(S.PATH, "/", -1)
    open_ = reliable_checkpoint(paths.select(S.PATH, F.lit("").alias("_so_far")))
    depth = 0
    while True:
        crowded = open_.groupBy("_so_far").agg(F.count(F.lit(1)).alias("_paths")).where(F.col("_paths") > limit)
        following = F.get(segments, F.lit(depth))
        wild = (
            open_.where(following != "")
            .groupBy("_so_far", following.alias("_next")).agg(F.lit(1).alias("_one"))
            .groupBy("_so_far").agg(F.count(F.lit(1)).alias("_different"))
        )
        branches = reliable_checkpoint(
            crowded.join(wild, "_so_far", "left").select("_so_far", (F.coalesce("_different", F.lit(0)) > limit).alias("_wild"))
        )
        n = branches.count()
        joined = join_small(open_, branches, "_so_far", "left", n * 400)
        rest = F.array_join(F.slice(segments, depth + 1, F.greatest(F.size(segments) - depth, F.lit(0))), "/")
        done.append(joined.where("_wild IS NULL").select(S.PATH, F.concat("_so_far", rest).alias("template")))
        if not n:
            break
        own = F.when(F.col("_wild") & (following != ""), WILDCARD).otherwise(following)
        last = F.size(segments) == depth + 1
        grown = joined.where("_wild IS NOT NULL").select(S.PATH, F.concat("_so_far", own).alias("_so_far"), last.alias("_last"))
        grown = reliable_checkpoint(grown)
        done.append(grown.where("_last").select(S.PATH, F.col("_so_far").alias("template")))
        open_ = grown.where("NOT _last").select(S.PATH, F.concat("_so_far", F.lit("/")).alias("_so_far"))
        depth += 1
    found = done[0]
    for part in done[1:]:
        found = found.unionByName(part)
    return found


def traffic_by_template(typed: DataFrame, limit: int = 20, error_status: int = ERROR_STATUS) -> DataFrame:
    """Distinct paths, requests, errors, error rate and mean latency of each path template.

    The log is reduced to one row for each path first.  Rows without a path have template NULL.
    """
    by_path = reliable_checkpoint(
        typed.groupBy(S.PATH).agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(is_error(S.STATUS, error_status)).alias("errors"),
            F.count(S.LATENCY).alias("_timed"),
            F.sum(S.LATENCY).alias("_ms"),
        )
    )
    named = reliable_checkpoint(path_templates(by_path.where(F.col(S.PATH).isNotNull()), limit))
    return (
        by_path.join(named, S.PATH, "left")
        .groupBy("template")
        .agg(
            F.count(S.PATH).alias("paths"),
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
            (F.sum("errors") / F.sum("requests")).alias("error_rate"),
            F.try_divide(F.sum("_ms"), F.sum("_timed")).alias("average_response_time_ms"),
        )
    )
