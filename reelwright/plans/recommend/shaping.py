"""The four truncation and shuffling strategies that serving jobs apply to a viewer's list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.functions.draws import Seed, random_sort_key, shuffle_array
from reelwright.operators.frames import union_with_label
from reelwright.operators.lists import fold
from reelwright.operators.ranking import top_n
from reelwright.sources.scratch import materialize


def shape_histories(
    history: DataFrame, seed: Seed, size: int = 20, min_length: int = 5
) -> DataFrame:
    """Build one title list per viewer and ``shape``, dropping viewers with fewer than ``min_length`` titles.

    'take' is the ``size`` most recent titles, latest first; 'take_random' shuffles those; 'random_take' samples
    the full history; and 'random' shuffles the full history. Only 'random' collects the full history into an array.
    """
    latest_views = materialize(
        history.groupBy("uid", "title_id").agg(F.expr("max(optime) AS optime"))
    )

    def collect_eligible_lists(ranked: DataFrame) -> DataFrame:
        return fold(ranked, ["uid"], "title_id").filter(f"size(items) >= {min_length}")

    def build_top_lists(order_by: Column) -> DataFrame:
        lists = collect_eligible_lists(
            top_n(latest_views, ["uid"], [order_by, "title_id"], max(size, min_length))
        )
        return lists.withColumn("items", F.slice("items", 1, size))

    most_recent = build_top_lists(F.desc("optime"))
    shapes = {
        "take": most_recent,
        "take_random": most_recent.withColumn(
            "items", shuffle_array("items", f"{seed}/take_random", "uid")
        ),
        "random_take": build_top_lists(
            random_sort_key(f"{seed}/random_take", "uid", "title_id")
        ),
        "random": collect_eligible_lists(
            latest_views.withColumn(
                "rank", random_sort_key(f"{seed}/random", "uid", "title_id")
            )
        ),
    }
    return union_with_label(shapes, "shape").selectExpr(
        "uid", "shape", "items", "size(items) AS n_items"
    )
