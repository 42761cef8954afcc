"""Jobs that publish training sets and feature vectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelwright.concurrency import side_by_side
from reelwright.jobs import datasets
from reelwright.jobs.run import Run
from reelwright.operators import sparse
from reelwright.operators.frames import union_with_label
from reelwright.operators.scaling import scale_by_max_and_deviation
from reelwright.plans.features import metadata, samples, tags

_PAIR_COLUMNS = ["uid", "title_id", "split", "label"]


def _publish_tag_vectors(
    run: Run,
    name: str,
    df: DataFrame,
    keys: Sequence[str],
    partition_col: str,
    *value_cols: str,
) -> None:
    """Publish each long-format column in ``value_cols`` as sparse vectors indexed by the tag dictionary."""
    n_dims = datasets.count_tag_dimensions(run)

    def publish_column(value_col: str) -> DataFrame:
        return run.publish(
            f"{name}/{value_col}",
            sparse.to_sparse(df, keys, n_dims, val=value_col),
            by=[partition_col],
        )

    side_by_side(run.spark, publish_column, value_cols)


def train_test_split(
    spark: SparkSession,
    tables: str,
    train_size: int = samples.TRAIN_SIZE,
    min_movies: int = samples.MIN_MOVIES,
    **settings,
) -> DataFrame:
    """Publish the rankers' train and test sets, holding out each active viewer's last movie."""
    run = Run(spark, tables, **settings)
    inputs = run.gather(datasets.total_scores, datasets.viewer_activity)
    split_df = run.publish(
        datasets.train_test_split,
        samples.train_test_split(*inputs, train_size, min_movies),
    )
    run.publish(
        f"samples/last_{train_size}_of_at_least_{min_movies}", split_df, by=["split"]
    )
    return split_df


def history_top_up(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Publish factor model predictions that pad short histories to 20 movies, separately from the real train set."""
    run = Run(spark, tables, **settings)
    inputs = run.gather(datasets.train_test_split, datasets.factor_movie_lists)
    return run.publish("history_top_up", samples.build_history_padding(*inputs))


def title_tag_features(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Publish weighted tag features per title, the tag dictionary, and one sparse vector per title."""
    run = Run(spark, tables, **settings)
    features_df = run.publish(datasets.title_tag_features)
    run.publish("tag_dictionary", features_df.select("idx", "tag_id").distinct())
    run.publish(datasets.title_tag_vectors)
    return features_df


def viewer_tag_profiles(
    spark: SparkSession, tables: str, aggregate: str = "avg", **settings
) -> DataFrame:
    """Publish each viewer's training and serving tag profiles: aggregated, IDF-weighted and normalised.

    ``aggregate`` combines a tag's values across the viewer's movies: 'avg', 'sum' to favour frequently watched
    tags, or 'max' for the strongest preference.
    """
    if aggregate not in ("avg", "sum", "max"):
        raise ValueError("aggregate must be avg, sum or max")
    run = Run(spark, tables, **settings)
    profile_datasets = (datasets.train_tag_profiles, datasets.serving_tag_profiles)
    train_df, serving_df = side_by_side(
        spark,
        lambda dataset: run.publish(dataset, dataset(run, aggregate)),
        profile_datasets,
    )
    profiles_df = union_with_label(
        {"train": train_df, "serving": serving_df}, "profile"
    )
    value_cols = ("mean_val", "idf_val", "val")
    _publish_tag_vectors(
        run,
        "viewer_tag_vectors",
        profiles_df,
        ["profile", "uid"],
        "profile",
        *value_cols,
    )
    return profiles_df


def tag_projection_features(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Publish viewer-movie tag interaction features for each train and test pair."""
    run = Run(spark, tables, **settings)
    run.publish(datasets.viewer_tag_strengths)
    projection_df = run.publish(datasets.tag_projection)
    _publish_tag_vectors(
        run, "projection_vectors", projection_df, _PAIR_COLUMNS, "split", "val"
    )
    return projection_df


def scaled_projection_features(
    spark: SparkSession, tables: str, **settings
) -> DataFrame:
    """Publish the pair features with max scaling and z-score scaling applied per split and dimension."""
    run = Run(spark, tables, **settings)
    projection_df = run.latest(datasets.tag_projection)
    scaled_df = scale_by_max_and_deviation(
        projection_df, ["split", "idx"], "val", tags.MIN_DEVIATION
    )
    scaled_df = run.publish("scaled_projection", scaled_df.drop("val"))
    _publish_tag_vectors(
        run,
        "projection_vectors",
        scaled_df,
        _PAIR_COLUMNS,
        "split",
        "max_scaled",
        "z_scaled",
    )
    return scaled_df.drop("label")


def feature_interactions(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Return each pair's projected features and their quadratic terms, so a linear model can learn interactions."""
    run = Run(spark, tables, **settings)
    key_cols = ["uid", "title_id"]
    vectors_df = sparse.to_sparse(
        run.latest(datasets.tag_projection),
        key_cols,
        datasets.count_tag_dimensions(run),
    )
    return sparse.expand_quadratic_terms(vectors_df, key_cols)


def profile_completion(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Publish the training tag profiles with zero entries imputed by a low-rank model."""
    run = Run(spark, tables, **settings)
    imputed_df = tags.impute_profiles(run.latest(datasets.train_tag_profiles), run.seed)
    imputed_df = run.publish("completed_tag_profiles", imputed_df)
    run.publish(
        "filled_tag_vectors",
        sparse.to_sparse(
            imputed_df, ["uid"], datasets.count_tag_dimensions(run), val="filled"
        ),
    )
    return imputed_df


def title_cluster_features(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Publish movie-to-cluster similarities, inter-cluster links, and the movie vectors derived from both."""
    run = Run(spark, tables, **settings)
    run.publish_all(datasets.title_closeness, datasets.cluster_links)
    features_df = run.publish(datasets.title_cluster_features)
    run.publish(datasets.title_cluster_vectors)
    return features_df


def viewer_cluster_features(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Publish each active viewer's movie cluster affinities, in long format and as one sparse vector."""
    run = Run(spark, tables, **settings)
    features_df = run.publish(datasets.viewer_cluster_features)
    run.publish(datasets.viewer_cluster_vectors)
    return features_df


def movie_metadata_clean(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Return the editorial metadata of online movies, parsed into typed values and arrays."""
    return metadata.clean_movie_metadata(
        datasets.current_programs(Run(spark, tables, **settings))
    )


def movie_metadata_vectors(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Publish the cleaned metadata as one sparse vector per movie, and return the features with their names."""
    run = Run(spark, tables, **settings)
    encoded_df = run.publish(
        "movie_metadata_features",
        metadata.encode_metadata(run.latest(datasets.movie_metadata)),
    )
    run.publish(
        "movie_metadata_vectors",
        sparse.to_sparse(encoded_df, ["sid"], sparse.count_dimensions(encoded_df)),
    )
    return encoded_df


def metadata_slot_profiles(
    spark: SparkSession,
    tables: str,
    fields: Sequence[str] = metadata.LIST_FIELDS,
    **settings,
) -> DataFrame:
    """Return each training viewer's top five actors, directors, genres, areas and languages."""
    run = Run(spark, tables, **settings)
    inputs = run.gather(
        datasets.train_test_split, datasets.valid_titles, datasets.movie_metadata
    )
    return metadata.build_slot_profiles(*inputs, fields)


def metadata_projection_features(
    spark: SparkSession, tables: str, **settings
) -> DataFrame:
    """Publish 25 features per train and test pair: the viewer's affinity for the movie's actors, genres, etc."""
    run = Run(spark, tables, **settings)
    inputs = run.gather(
        datasets.train_test_split, datasets.valid_titles, datasets.movie_metadata
    )
    profiles_df = run.publish(
        "metadata_slot_profiles", metadata.build_slot_profiles(*inputs)
    )
    return run.publish(
        "metadata_projection",
        metadata.build_slot_features(*inputs, profiles_df),
        by=["split"],
    )


def cluster_ranking_features(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Publish one labelled vector per train and test pair: viewer and movie cluster features, and their interaction."""
    return (
        Run(spark, tables, **settings)
        .publish(datasets.cluster_ranking_features, by=["split"])
        .drop("n_dims")
    )


def tag_ranking_features(spark: SparkSession, tables: str, **settings) -> DataFrame:
    """Publish one high-dimensional labelled vector per pair: viewer and movie tag features, and their interaction."""
    return Run(spark, tables, **settings).publish(
        datasets.tag_ranking_features, by=["split"]
    )
