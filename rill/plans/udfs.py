"""Click jobs written with user functions; each equals a built-in job.

They show the user-code surface on real data: a per-user fold, a vectorized map, a
vectorized predicate and a flat map.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.operators import udf
from rill.operators.scan import ROWS_PER_BLOCK
from rill.sources.tables import read_clicks


VIEWS_SCHEMA = "seq bigint, user_name string, page_views bigint"


def view_pairs(clicks: DataFrame) -> DataFrame:
    """Each click as one view of its user."""
    return clicks.select("seq", "user_name", F.lit(1).cast("long").alias("page_views"))


def add_views(acc: dict, row: dict) -> dict:
    """Keep the name, add the numbers."""
    return {"seq": row["seq"], "user_name": acc["user_name"], "page_views": acc["page_views"] + row["page_views"]}


def both_views(first: dict, second: dict) -> dict:
    """The views of two stretches of clicks together."""
    return add_views(first, second)


def reduce_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user after each click, the clicks so far, as a fold of ``(user, 1)`` pairs."""
    pairs = view_pairs(read_clicks(spark, data_dir))
    return udf.running_reduce(pairs, "user_name", "seq", add_views, VIEWS_SCHEMA, merge=both_views)


LOADS_SCHEMA = (
    "seq bigint, user_name string, url string, first_url string, clicks bigint, first_streak bigint, "
    "streak bigint, longest bigint"
)


def single_loads(clicks: DataFrame) -> DataFrame:
    """Each click as a stretch of one click, in ``LOADS_SCHEMA``."""
    one = [F.lit(1).cast("long").alias(n) for n in ("clicks", "first_streak", "streak", "longest")]
    return clicks.select("seq", "user_name", "url", F.col("url").alias("first_url"), *one)


def join_loads(first: dict, second: dict) -> dict:
    """Two successive stretches of a user's clicks as one.

    A stretch knows its first and last URL, and how many clicks in a row it starts and ends with, so a
    run of equal URLs may go on across the seam.
    """
    goes_on = first["url"] == second["first_url"]
    first_all_equal = goes_on and first["first_streak"] == first["clicks"]
    second_all_equal = goes_on and second["streak"] == second["clicks"]
    across = first["streak"] + second["first_streak"] if goes_on else 0
    return {
        "seq": second["seq"],
        "user_name": first["user_name"],
        "url": second["url"],
        "first_url": first["first_url"],
        "clicks": first["clicks"] + second["clicks"],
        "first_streak": across if first_all_equal else first["first_streak"],
        "streak": across if second_all_equal else second["streak"],
        "longest": max(first["longest"], second["longest"], across),
    }


def reload_streaks(
    spark: SparkSession, data_dir: str, step: Callable[[dict, dict], dict] = join_loads,
    merge: Callable[[dict, dict], dict] | None = join_loads, rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """After each click, how often in a row the user has loaded its URL, and the user's longest such run.

    ``step`` adds a click to what is known of the clicks before it, and ``merge`` joins two successive
    stretches of clicks; both work on rows of ``LOADS_SCHEMA``. A click is a stretch of one, so the same
    function does both.
    """
    loads = single_loads(read_clicks(spark, data_dir))
    folded = udf.running_reduce(loads, "user_name", "seq", step, LOADS_SCHEMA, merge=merge, rows_per_block=rows_per_block)
    return folded.select("seq", "user_name", "streak", "longest")


def _url_of(url: pd.Series) -> pd.Series:
    return url


def udf_project_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click mapped to its URL by a user function."""
    clicks = read_clicks(spark, data_dir).select("seq", "url")
    return udf.map_column(clicks, _url_of, ["url"], "string", "mapped").select("seq", F.col("mapped").alias("url"))


def _is_basket(url: pd.Series) -> pd.Series:
    return url == "/basket"


def udf_filter_url_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks whose URL is exactly '/basket', kept by a user predicate."""
    return udf.filter_rows(read_clicks(spark, data_dir), _is_basket, ["url"])


def _fields(row: dict):
    ts = row["ts_ms"]
    yield row["seq"], 0, "null" if row["user_name"] is None else row["user_name"]
    yield row["seq"], 1, "null" if row["url"] is None else row["url"]
    yield row["seq"], 2, "null" if ts is None else str(int(ts))


def udtf_flatten_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three text rows per click (user, URL, timestamp digits) from a user flat map."""
    clicks = read_clicks(spark, data_dir).select("seq", "user_name", "url", "ts_ms")
    return udf.flat_map(clicks, _fields, "seq long, pos int, value string")
