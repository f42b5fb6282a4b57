"""URL filter: allow and block rules on hosts and path prefixes, matched by a range join.

A rule ``example.org/es/`` holds for ``example.org`` and all its subdomains where the URL's
path starts with ``/es/``. Under one host, written with its labels reversed, the paths that
start with a prefix are one interval of the sort order. So rule boundaries and URL keys are
sorted together, and a sweep knows the innermost open rule at every key. Nested rules form
a stack: its depth is a running sum of openings and closings, and after a rule closes, the
rule last opened at the remaining depth is on top again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.ordered import in_order, slice_of

ALLOW, BLOCK = "allow", "block"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def _reversed_labels(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _rule_boundaries(rules: DataFrame) -> DataFrame:
    """One row per opening and closing of a rule's interval: ``_host``, ``_at`` and the rule
    on top of the stack from there on (null: none)."""
    cut = F.instr("rule", "/")
    one = (
        rules.where(F.col("rule").isNotNull())
        .groupBy("rule").agg(F.max("verdict").alias("verdict"))  # "block" wins over "allow"
        .select(
            F.struct(F.length("rule").alias("length"), "rule", "verdict").alias("_rule"),
            _reversed_labels(F.when(cut > 0, F.substring_index("rule", "/", 1)).otherwise(F.col("rule"))).alias("_host"),
            F.when(cut > 0, F.expr("substring(rule, instr(rule, '/'))")).otherwise(F.lit("")).alias("_path"),
        )
    )
    start = F.encode("_path", "UTF-8")
    # No UTF-8 text holds the byte FF, so it ends the interval of everything with this prefix.
    ends = one.select("_host", F.concat(start, F.unhex(F.lit("FF"))).alias("_at"), F.lit(-1).alias("_step"), F.lit(None).cast(one.schema["_rule"].dataType).alias("_rule"), (-F.length("_path")).alias("_nest"))
    events = one.select("_host", start.alias("_at"), F.lit(1).alias("_step"), "_rule", F.length("_path").alias("_nest")).unionByName(ends)
    sweep = Window.partitionBy("_host").orderBy("_at", "_nest")
    level = Window.partitionBy("_host", "_depth").orderBy("_at", "_nest")
    return (
        events.withColumn("_depth", F.sum("_step").over(sweep))
        .withColumn("_top", F.when(F.col("_depth") > 0, F.last("_rule", ignorenulls=True).over(level)))
        .select("_host", "_at", F.col("_nest").cast("long").alias("_nest"), "_top")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Verdict on every URL: id, ``host``, ``path``, ``rule`` (the longest that fits, or null)
    and ``verdict`` (the rule's, else ``default``).

    ``rules`` has ``rule`` and ``verdict`` (allow or block). A null URL or one without
    ``://`` has an empty host and path and fits no rule. Repeated rows are judged each;
    repeated rules count once, and a rule both allowed and blocked blocks.
    """
    urls = pages.select(F.col(id_column), F.col(url_column).alias("_url")).select(id_column, host_of(F.col("_url")).alias("host"), path_of(F.col("_url")).alias("path"))
    # Equal places need one answer only, which also folds a host that holds most pages' URLs.
    places = urls.where(F.col("host") != "").select("host", "path").distinct()
    boundaries = _rule_boundaries(rules)
    # No rule's host has more labels than this, so longer endings of a host fit none.
    deepest = boundaries.agg(F.max(F.size(F.split("_host", r"\.")))).first()[0] or 1
    ending = F.split(F.substring_index("host", ".", -deepest), r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(ending)), lambda n: F.array_join(F.reverse(F.slice(ending, -n, n)), "."))
    keys = (
        places.withColumn("_host", F.explode(suffixes))
        .join(boundaries.select("_host").distinct(), "_host", "left_semi")
        .select("_host", F.encode("path", "UTF-8").alias("_at"), F.lit(1 << 40).alias("_nest"), F.lit(None).cast(boundaries.schema["_top"].dataType).alias("_top"), "host", "path")
    )
    marks = boundaries.select("*", F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"))
    placed = in_order(keys.unionByName(marks), "_host", "_at", "_nest", "host").withColumn("_slice", slice_of("_place"))
    # The state is wrapped, so that "no rule is open" differs from "nothing known yet".
    state = F.when(F.col("host").isNull(), F.struct("_host", "_top"))
    carried = (
        placed.where(F.col("host").isNull()).groupBy("_slice").agg(F.max_by(F.struct("_host", "_top"), "_place").alias("_last"))
    )
    slices = placed.select("_slice").distinct().join(carried, "_slice", "left").select(
        "_slice", F.last("_last", ignorenulls=True).over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)).alias("_carried")
    )
    inside = Window.partitionBy("_slice").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    swept = placed.withColumn("_state", F.last(state, ignorenulls=True).over(inside)).join(slices, "_slice")
    now = F.coalesce("_state", "_carried")
    best = (
        swept.where(F.col("host").isNotNull()).withColumn("_now", now)
        .where((F.col("_now._host") == F.col("_host")) & F.col("_now._top").isNotNull())
        .groupBy("host", "path").agg(F.max("_now._top").alias("_best"))
    )
    return urls.join(best, ["host", "path"], "left").select(
        id_column, "host", "path", F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit(default)).alias("verdict")
    )
