"""Installer segmentation using k-means clustering."""

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.measures import safe_divide
from fleetlake.gold.dashboard import load_partner_measures
from fleetlake.models.training import report_metrics, with_convergence
from fleetlake.sources.tables import Table

MIN_ORDERS = 5
_LEAD_TIMES = ("media_dias_transporte", "media_dias_instalacao")
FEATURES = ("install_rate", "pending_rate", *_LEAD_TIMES)


def assign_segments(
    partners: DataFrame, segments: int, model_dir: str | None = None
) -> DataFrame:
    """Add ``segment`` by running k-means to convergence on the standardised features.

    Segments are numbered by descending installation rate, so IDs stay roughly comparable across runs.
    """
    # MLlib needs at least two centroids to predict.
    if len(partners.select(*FEATURES).distinct().take(2)) < 2:
        return partners.withColumn("segment", F.lit(0))
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="measured"),
        StandardScaler(inputCol="measured", outputCol="features", withMean=True),
        KMeans(k=segments, seed=0, maxIter=200, predictionCol="cluster"),
    ]
    model = Pipeline(stages=stages).fit(partners)
    kmeans_model = model.stages[-1]
    metrics = partners.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit(kmeans_model.summary.trainingCost).alias("cost")
    )
    report_metrics(
        with_convergence(
            metrics, kmeans_model.summary.numIter, kmeans_model.getMaxIter()
        ),
        model_dir,
        "partner_segments",
    )
    install_rates = np.array(kmeans_model.clusterCenters())[
        :, FEATURES.index("install_rate")
    ]
    segment_ids = F.lit((-install_rates).argsort().argsort().tolist())
    return model.transform(partners).select(
        *partners.columns, F.get(segment_ids, "cluster").alias("segment")
    )


def partner_segments(
    spark: SparkSession,
    bronze_dir: str,
    silver_dir: str | None = None,
    gold_dir: str | None = None,
    model_dir: str | None = None,
    segments: int = 4,
) -> DataFrame:
    """Cluster installers by installation rate, pending rate and lead times, and store each segment's centroid.

    Installers with few orders or a missing lead time are excluded because their metrics are unreliable.
    """
    orders_col = "total_ordens_servico"
    measure_cols = (orders_col, "qtd_instalados", "qtd_pendentes", *_LEAD_TIMES)
    partners = (
        load_partner_measures(spark, bronze_dir, silver_dir, gold_dir, *measure_cols)
        .where(F.col(orders_col) >= MIN_ORDERS)
        .dropna(subset=_LEAD_TIMES)
        .withColumns(
            {
                "install_rate": safe_divide("qtd_instalados", orders_col),
                "pending_rate": safe_divide("qtd_pendentes", orders_col),
            }
        )
        .select("nome_instalador", "cidade_base", *FEATURES)
    )
    segmented_partners = assign_segments(partners, segments, model_dir)
    feature_means = (F.avg(name).alias(name) for name in FEATURES)
    centroids = segmented_partners.groupBy("segment").agg(
        F.count("*").alias("partners"), *feature_means
    )
    Table(spark, model_dir, "partner_segment_centres").replace(centroids)
    return segmented_partners
