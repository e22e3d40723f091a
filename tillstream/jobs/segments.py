"""Offline clustering of sales lines and RFM customer segmentation, on standardised features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, countDistinct, greatest, lit, log1p, unix_date
from pyspark.sql.types import ArrayType

from tillstream.clustering.assign import with_prediction
from tillstream.clustering.model import Cluster, Model, OnlineSettings
from tillstream.clustering.offline import FitResult, fit_k_values, refit_scaled
from tillstream.clustering.scaling import Scaler
from tillstream.functions.measures import revenue
from tillstream.runtime import cached, run_concurrently, create_local_df
from tillstream.schemas import DOUBLE, INT, LONG, MONEY, TEXT, build_schema
from tillstream.sources.folder_table import FolderTable

CUSTOMER_SEGMENTS_SCHEMA = build_schema(
    customer_id=TEXT, recency_days=INT, invoices=LONG, revenue=MONEY, segment=INT
)
# Centres are stored as z-scores, along with the scaler parameters needed to scale new points.
SCALED_MODEL_SCHEMA = build_schema(
    cluster_no=INT,
    center=ArrayType(DOUBLE),
    weight=DOUBLE,
    features=ArrayType(TEXT),
    means=ArrayType(DOUBLE),
    deviations=ArrayType(DOUBLE),
)

_LOG_MEASURES = {
    f"log_{name}": name for name in ("recency_days", "invoices", "revenue")
}


def fit_scaled_lines(
    home_df: DataFrame, path: str, settings: OnlineSettings = OnlineSettings()
) -> tuple[FitResult, Scaler]:
    """Cluster sales lines on z-scores, starting from the seeded centres, and save the model."""
    fit_result, scaler = refit_scaled(
        home_df, settings.seeded_model(), settings.features
    )
    save_scaled_model(home_df.sparkSession, fit_result.model, scaler, path)
    return fit_result, scaler


def customer_activity(home_df: DataFrame) -> DataFrame:
    """Return the last purchase date, invoice count and revenue for each known customer."""
    sales_df = home_df.dropna(
        subset=["customer_id", "invoice_date", "quantity", "unit_price"]
    )
    return sales_df.groupBy("customer_id").agg(
        F.max("invoice_date").cast("date").alias("last_day"),
        countDistinct("invoice_no").alias("invoices"),
        revenue().alias("revenue"),
    )


def segment_customers(
    home_df: DataFrame, path: str, num_segments: int = 5, seed: int = 1
) -> FolderTable:
    """Segment customers by recency, frequency and monetary value (RFM).

    All three measures are long-tailed, so they are log-transformed and standardised before
    clustering. Segments are numbered by ascending mean revenue. The ``segments`` table and the
    ``model`` are written under ``path``.
    """
    spark = home_df.sparkSession
    features = list(_LOG_MEASURES)
    table = FolderTable(spark, f"{path}/segments", CUSTOMER_SEGMENTS_SCHEMA)
    with cached(customer_activity(home_df)) as activity_df:
        latest_day = activity_df.selectExpr("max(unix_date(last_day))").first()[0]
        customers_df = activity_df.withColumn(
            "recency_days", lit(latest_day).cast("int") - unix_date("last_day")
        ).withColumns(
            {
                log_name: log1p(greatest(name, lit(0)))
                for log_name, name in _LOG_MEASURES.items()
            }
        )
        scaler = Scaler.fit(customers_df, features)
        scaled_df = scaler.scale(customers_df)
        fits_by_k = fit_k_values(scaled_df, range(1, num_segments + 1), features, seed)
        model = _renumber_by_mean_revenue(
            scaled_df, fits_by_k[max(fits_by_k)].model if fits_by_k else (), features
        )
        predictions_df = with_prediction(scaled_df, model, features)
        run_concurrently(
            spark,
            lambda: table.replace(
                predictions_df.withColumnRenamed("prediction", "segment")
            ),
            lambda: save_scaled_model(spark, model, scaler, f"{path}/model"),
        )
    return table


def save_scaled_model(
    spark: SparkSession, model: Model, scaler: Scaler, path: str
) -> None:
    scaler_params = scaler.features, scaler.means, scaler.deviations
    rows = [
        (cluster.number, cluster.center, cluster.weight, *scaler_params)
        for cluster in model
    ]
    centers_df = create_local_df(spark, rows, SCALED_MODEL_SCHEMA).coalesce(1)
    FolderTable(spark, path, SCALED_MODEL_SCHEMA).replace(centers_df)


def _renumber_by_mean_revenue(
    scaled_df: DataFrame, model: Model, features: list[str]
) -> Model:
    mean_revenue_df = (
        with_prediction(scaled_df, model, features)
        .groupBy("prediction")
        .agg(F.sum("revenue").cast("double") / count("*"))
    )
    ranked = sorted(
        (mean, cluster_no) for cluster_no, mean in mean_revenue_df.collect()
    )
    return tuple(
        Cluster(rank, model[cluster_no].center, model[cluster_no].weight)
        for rank, (_, cluster_no) in enumerate(ranked)
    )
