"""Cluster districts by road profile, so that a district can be compared with its peers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, isnull, lit

from roadzones.functions import tags
from roadzones.operators.containment import points_in_polygons
from roadzones.operators.selection import select_roads
from roadzones.operators.shapes import as_anchors
from roadzones.plans.districts import DISTRICT_CELL_M, read_districts
from roadzones.plans.inputs import read_lines
from roadzones.runtime import materialize, materialize_all

NUM_CLUSTERS = 4
SHARE_COLUMNS = ["main_share", "slow_share", "untagged_share"]

_NUM_STARTS = 3
# Cap on attempts. In the rare case that a run leaves a cluster empty, it does not count towards _NUM_STARTS.
_MAX_STARTS = 50
_MAX_ITERATIONS = 200
_PROFILES_PER_PARTITION = 1_000_000


def district_profiles(lines: DataFrame, districts: DataFrame) -> DataFrame:
    """Compute the shares of main, slow and untagged roads among the roads that start in each district."""
    flags = tags.is_main_road(), tags.is_slow(col("maxspeed")), isnull("maxspeed")
    roads = select_roads(lines).select(
        *(flag.cast("int").alias(name) for name, flag in zip(SHARE_COLUMNS, flags)),
        "geom",
    )
    district_roads = points_in_polygons(
        *materialize_all(as_anchors(roads), districts), DISTRICT_CELL_M
    )
    return district_roads.groupBy("district_fid").agg(
        *(avg(name).alias(name) for name in SHARE_COLUMNS)
    )


def cluster_profiles(profiles: DataFrame, n_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Add ``cluster_no`` from the best of several k-means runs, with k capped at the number of distinct profiles."""
    profiles = materialize(profiles)
    distinct_df = profiles.groupBy(*SHARE_COLUMNS).count()
    n_distinct = distinct_df.count()
    if n_distinct < 2:
        return profiles.withColumn("cluster_no", lit(1))

    # Random initialisation depends on partitioning and row order, so derive both from the data alone.
    sorted_df = distinct_df.repartition(
        n_distinct // _PROFILES_PER_PARTITION + 1, *SHARE_COLUMNS
    ).sortWithinPartitions(*SHARE_COLUMNS)
    assembler = VectorAssembler(inputCols=SHARE_COLUMNS, outputCol="features")
    train_df = materialize(assembler.transform(sorted_df))
    k = min(n_clusters, n_distinct)
    models = []
    for seed in range(_MAX_STARTS):
        model = KMeans(
            k=k,
            weightCol="count",
            tol=0,
            maxIter=_MAX_ITERATIONS,
            initSteps=5,
            seed=seed,
        ).fit(train_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            models.append(model)
        if len(models) == _NUM_STARTS:
            break
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 9))
    return best_model.transform(assembler.transform(profiles)).selectExpr(
        *profiles.columns, "prediction + 1 AS cluster_no"
    )


def cluster_district_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the road profile and cluster of each district that has roads."""
    districts = read_districts(spark, data_dir).select("district_fid", "rings")
    return cluster_profiles(district_profiles(read_lines(spark, data_dir), districts))
