"""Association rule mining for offence categories that co-occur in a case."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.sources.scratch import materialize

# A frequent itemset must occur in at least MIN_SUPPORT_COUNT cases and 1 / MIN_SUPPORT_DENOMINATOR of all cases.
MIN_SUPPORT_COUNT = 5
MIN_SUPPORT_DENOMINATOR = 10_000


def mine_association_rules(raw_df: DataFrame) -> DataFrame:
    """Return support, confidence and lift for every single-consequent rule from the frequent category itemsets."""
    grouped_by_case = raw_df.dropna(subset=["incident_number"]).groupBy(
        "incident_number"
    )
    baskets = materialize(
        grouped_by_case.agg(F.collect_set("incident_category").alias("items")).select(
            "items"
        ),
        "baskets",
    )
    total_cases, multi_category_count = baskets.selectExpr(
        "count(*)", "count_if(size(items) > 1)"
    ).first()
    min_count = max(MIN_SUPPORT_COUNT, -(-total_cases // MIN_SUPPORT_DENOMINATOR))

    itemset_counts = (
        baskets.select(F.explode("items").alias("item"))
        .groupBy(F.array("item").alias("items"))
        .count()
    )
    if multi_category_count >= min_count:
        # Most cases have one category and cannot contribute to larger itemsets, so exclude them from FP-Growth.
        # Subtract 0.5 from the minimum count so floating-point rounding cannot shift the support threshold.
        num_partitions = int(
            raw_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        model = FPGrowth(
            minSupport=(min_count - 0.5) / multi_category_count,
            numPartitions=num_partitions,
        ).fit(baskets.where("size(items) > 1"))
        itemset_counts = itemset_counts.union(
            model.freqItemsets.where("size(items) > 1").select(
                F.sort_array("items"), "freq"
            )
        )
    itemset_counts = materialize(itemset_counts, "itemsets")

    rules = itemset_counts.where("size(items) > 1").selectExpr(
        "items", "count AS case_count", "explode(items) AS consequent"
    )
    return (
        rules.withColumn("rest", F.expr("array_remove(items, consequent)"))
        .join(itemset_counts.selectExpr("items AS rest", "count AS rest_cases"), "rest")
        .join(
            itemset_counts.where("size(items) = 1").selectExpr(
                "items[0] AS consequent", "count AS own_cases"
            ),
            "consequent",
        )
        .selectExpr(
            "array_join(rest, '|') AS antecedent",
            "consequent",
            "case_count",
            f"case_count / {total_cases} AS support",
            "case_count / rest_cases AS confidence",
            f"case_count / rest_cases / (own_cases / {total_cases}) AS lift",
        )
    )
