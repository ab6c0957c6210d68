"""User segmentation by the areas of the app that users visit."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, expr, isnotnull

from clickweir.functions.text import is_non_blank
from clickweir.sources.scratch import checkpoint_eagerly
from clickweir.sources.storage import create_literal_df

AREAS = ("pay", "offers", "friends", "history")


def segment_users(
    events: DataFrame,
    model_dir: str,
    areas: Sequence[str] = AREAS,
    num_segments: int = 4,
    seed: int = 1,
) -> DataFrame:
    """Cluster users with k-means on the share of their views in each area.

    An area's screens are those named ``<area>:...``. The cluster centres are saved in ``model_dir``.
    """
    share_indicators = {
        f"{area}_share": col("screen_name").startswith(f"{area}:") for area in areas
    }
    user_features = checkpoint_eagerly(
        events.filter(is_non_blank("user_id") & isnotnull("screen_name"))
        .select("user_id", "event_id", "screen_name")
        .distinct()
        .groupBy("user_id")
        .agg(
            *(
                avg(is_in_area.cast("int")).alias(name)
                for name, is_in_area in share_indicators.items()
            )
        )
    )
    centres = _fit_centres(user_features.select(*share_indicators), num_segments, seed)
    schema = ", ".join(
        ["segment int", *(f"{name} double" for name in share_indicators)]
    )
    centre_rows = [(segment, *centre) for segment, centre in enumerate(centres)]
    create_literal_df(events.sparkSession, centre_rows, schema).coalesce(
        1
    ).write.parquet(f"{model_dir}/centres")
    distances = [
        " + ".join(
            f"pow(`{name}` - {coord}D, 2)" for name, coord in zip(share_indicators, c)
        )
        for c in centres
    ]
    candidates_sql = ", ".join(
        f"struct({distance} AS distance, {i} AS segment)"
        for i, distance in enumerate(distances)
    )
    return user_features.withColumn(
        "segment", expr(f"array_min(array({candidates_sql})).segment")
    )


def _fit_centres(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Return the k-means cluster centres, or the distinct points if there are at most ``k`` of them."""
    distinct_points = points.distinct().take(k + 1)
    if len(distinct_points) <= k:
        return sorted(map(list, distinct_points)) or [[0.0] * len(points.columns)]
    vectors = points.select(array_to_vector(array(points.columns)).alias("features"))
    model = KMeans(k=k, seed=seed, initSteps=5, maxIter=100, tol=1e-3).fit(vectors)
    return sorted(centre.tolist() for centre in model.clusterCenters())
