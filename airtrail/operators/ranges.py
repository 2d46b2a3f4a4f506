"""How far forecasts still move before they settle, learned from how earlier ones did."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtrail.functions import BUSINESS_KEY, business_key_partition

#: Forecasts are compared with their last value at whole multiples of this lead time.
STEP_HOURS = 6
#: A lead time with fewer settled forecasts is judged by all lead times of its variable.
LEAST_SETTLED = 100


def _is_number(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def _steps_before(moment: Column) -> Column:
    """Lead time of the forecast hour at ``moment``, in steps."""
    return (F.unix_micros("time_from_ts") - F.unix_micros(moment)) / (STEP_HOURS * 3_600_000_000)


def settled_ratios(history: DataFrame, as_of: Column) -> DataFrame:
    """``variable``, ``lead`` in steps, and the last value over the one in force so long before the hour.

    Covers the hours that began by ``as_of``.
    """
    final = F.max_by("value_double", "valid_from").over(Window.partitionBy(*business_key_partition()))
    first = F.coalesce(F.greatest(F.floor(_steps_before(F.col("valid_to"))), F.lit(0)), F.lit(0)) + 1
    last = F.floor(_steps_before(F.col("valid_from")))
    return (
        history.filter(F.col("time_from_ts") <= as_of)
        .select("variable", (F.try_divide(final, "value_double")).alias("ratio"), first.alias("first"), last.alias("last"))
        .filter(_is_number(F.col("ratio")) & (F.col("first") <= F.col("last")))
        .select("variable", F.explode(F.sequence("first", "last")).alias("lead"), "ratio")
    )


def forecast_ranges(history: DataFrame, as_of, share: float = 0.8, accuracy: int = 10_000) -> DataFrame:
    """For each coming hour, the range in which its value settles with a probability of ``share``.

    ``history`` holds what was known at ``as_of``. Revisions grow with the value, so ranges
    are learned as ratios, per variable and lead time. Without any settled forecast
    of its variable, a value's range is the value itself.
    """
    as_of = F.lit(as_of).cast("timestamp")
    tails = [(1 - share) / 2, (1 + share) / 2]
    learned = (
        settled_ratios(history, as_of)
        .rollup("variable", "lead")  # a lead of NULL stands for all lead times
        .agg(F.percentile_approx("ratio", tails, accuracy).alias("ratios"), F.count("*").alias("n"))
        .filter(F.col("variable").isNotNull() & (F.col("lead").isNull() | (F.col("n") >= LEAST_SETTLED)))
        .groupBy("variable")
        .agg(
            F.map_from_entries(F.collect_list(F.when(F.col("lead").isNotNull(), F.struct("lead", "ratios")))).alias("by_lead"),
            F.max(F.when(F.col("lead").isNull(), F.col("ratios"))).alias("overall"),
        )
    )
    value = F.col("value_double")
    ratios = F.coalesce(F.try_element_at("by_lead", F.ceil(_steps_before(as_of))), "overall")
    ends = [F.coalesce(F.nanvl(value * ratios[i], value), value) for i in (0, 1)]
    return (
        history.filter(F.col("valid_to").isNull() & (F.col("time_from_ts") > as_of) & value.isNotNull() & ~F.isnan(value))
        .join(learned, "variable", "left")
        .select(*BUSINESS_KEY, value.alias("value"), F.least(*ends).alias("low"), F.greatest(*ends).alias("high"))
    )
