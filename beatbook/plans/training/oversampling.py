"""Class balancing by oversampling minority labels with synthetic rows.

See Chawla, Bowyer, Hall and Kegelmeyer, "SMOTE: Synthetic minority over-sampling technique", 2002.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatbook.operators.neighbors import find_nearest_neighbors
from beatbook.operators.ranking import with_row_number
from beatbook.operators.sampling import uniform_draw
from beatbook.operators.skew import salted_join
from beatbook.plans.training.features import LABEL, STANDARD_FEATURES
from beatbook.schemas import BIGINT, DOUBLE, TEXT, schema_of
from beatbook.sources.literals import create_literal_df
from beatbook.sources.scratch import materialize

NUM_NEIGHBORS = 5

# An extra dimension separates the labels by this distance, so that a single search finds neighbors within each label.
_LABEL_SEPARATION = 1e12
_COPIES_PER_TASK = 10_000

_NUMERIC_FEATURES = list(STANDARD_FEATURES.numeric)
# Composite key for a distinct point. Scalar columns, highest cardinality first, sort much faster than an array.
_POINT_KEY = [*reversed(_NUMERIC_FEATURES), "offset"]
_QUOTAS_SCHEMA = schema_of(**{LABEL: TEXT}, offset=DOUBLE, each=BIGINT, extra=BIGINT)


def generate_synthetic_rows(examples: DataFrame, seed: int) -> DataFrame:
    """Generate the synthetic rows that bring every class with at least two rows up to the majority class size.

    Each row is interpolated a random fraction (``gap``) of the way from its source row to one of the source's five
    nearest same-label neighbors, by standardized numeric features. Source rows are chosen round-robin within each
    label, and all random draws are hashes of the row ID.
    """
    examples = materialize(
        examples.select("row_id", LABEL, "police_district", *_NUMERIC_FEATURES),
        "examples",
    )
    stddevs = examples.agg(
        *(
            F.when(F.min(name) < F.max(name), F.stddev(name))
            for name in _NUMERIC_FEATURES
        )
    ).first()
    label_counts = sorted(examples.groupBy(LABEL).count().collect())
    majority_count = max((count for _, count in label_counts), default=0)
    quotas = [
        (label, index * _LABEL_SEPARATION, *divmod(majority_count - count, count))
        for index, (label, count) in enumerate(label_counts)
        if 2 <= count < majority_count
    ]
    # Round each standard deviation: its last digits depend on row order and must not break ties between distances.
    scaled_features = [
        F.col(name) / float(f"{std:.11g}")
        for name, std in zip(_NUMERIC_FEATURES, stddevs, strict=True)
        if std
    ]
    sources = examples.join(
        F.broadcast(create_literal_df(examples.sparkSession, quotas, _QUOTAS_SCHEMA)),
        LABEL,
    ).withColumns(
        {
            "point": F.array("offset", *scaled_features),
            "values": F.array(*_NUMERIC_FEATURES),
            "turn": uniform_draw("row_id", "turn", seed),
        }
    )
    sources = with_row_number(sources, [LABEL], ["turn", "row_id"], "place")
    sources = materialize(
        sources.withColumn("copies", F.expr("each + bigint(place <= extra)")), "sources"
    )

    neighbors = F.slice(
        F.filter("nearest", lambda neighbor: neighbor.id != F.col("row_id")),
        1,
        NUM_NEIGHBORS,
    )
    selected_df = sources.where("copies > 0").select(
        "row_id", LABEL, "police_district", "values", "copies", *_POINT_KEY
    )
    sources = salted_join(
        selected_df, _find_nearest_rows(sources), _POINT_KEY
    ).withColumn("nearest", neighbors)
    # Each row of a very rare label generates many copies, so split them into chunks and repartition to avoid skew.
    chunks = sources.withColumn(
        "first", F.expr(f"explode(sequence(1L, copies, {_COPIES_PER_TASK}))")
    )
    copy_numbers = F.expr(
        f"explode(sequence(int(first), int(least(copies, first + {_COPIES_PER_TASK} - 1))))"
    )
    samples = chunks.repartition("row_id", "first").withColumn("copy_no", copy_numbers)
    neighbor_index = F.floor(
        uniform_draw("draw", "neighbor", seed) * F.size("nearest")
    ).cast("int")
    samples = samples.withColumn("draw", F.struct("row_id", "copy_no")).withColumns(
        {
            "neighbor": F.col("nearest")[neighbor_index],
            "gap": uniform_draw("draw", "gap", seed),
        }
    )
    interpolation_exprs = [
        f"values[{i}] + gap * (neighbor.values[{i}] - values[{i}]) AS {name}"
        for i, name in enumerate(_NUMERIC_FEATURES)
    ]
    lineage_columns = ["row_id", "copy_no", "neighbor.id AS neighbor_id", "gap"]
    return samples.selectExpr(
        *lineage_columns, LABEL, "police_district", *interpolation_exprs
    )


def _find_nearest_rows(sources: DataFrame) -> DataFrame:
    """Find the ``nearest`` rows to each distinct ``point``, with one extra because a row is not its own neighbor."""
    k = NUM_NEIGHBORS + 1
    rank_within_point = F.row_number().over(
        Window.partitionBy(*_POINT_KEY).orderBy("id")
    )
    candidates = sources.selectExpr("row_id AS id", "point", "values", *_POINT_KEY)
    candidates = candidates.withColumn("among_equals", rank_within_point).where(
        F.col("among_equals") <= k
    )
    candidates = materialize(candidates, "candidates")
    points = candidates.where("among_equals = 1")

    matches = find_nearest_neighbors(points, candidates, k).withColumnRenamed(
        "candidate", "id"
    )
    # Drop cross-label matches: a label with too few rows matches the next label, whose rows all tie at that distance.
    matches = matches.where(F.col("distance") < _LABEL_SEPARATION**2 / 2)
    sorted_neighbors = F.sort_array(
        F.collect_list(F.struct("distance", "id", "values"))
    )
    neighbors = (
        matches.join(candidates, "id")
        .groupBy("query")
        .agg(F.slice(sorted_neighbors, 1, k).alias("nearest"))
    )
    return materialize(
        points.selectExpr("id AS query", *_POINT_KEY)
        .join(neighbors, "query")
        .drop("query"),
        "neighbors",
    )
