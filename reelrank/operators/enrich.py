"""Build user and movie feature tables and join them to ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.clock import day_of_week, hour_of_day
from reelrank.functions.genres import genre_flag_list, genre_text, genre_tokens
from reelrank.functions.labels import LabelRules, binary_label
from reelrank.functions.numeric import age_band
from reelrank.functions.parsing import parse_year
from reelrank.operators.skew import join_lookup
from reelrank.schema import EXAMPLE_COLUMNS, NO_GENRE, PROFILE_COLUMNS


def with_release_year(movies: DataFrame) -> DataFrame:
    """Add `release_year` and `year_imputed`, imputing the catalog median for unparseable dates.

    The median is exact and stores only one count per distinct four-digit year.
    """
    parsed = movies.withColumn("_year", parse_year("release_date"))
    median_year = parsed.selectExpr("median(_year)").scalar()
    year_cols = {
        "release_year": F.coalesce("_year", median_year),
        "year_imputed": F.isnull("_year"),
    }
    return parsed.withColumns(year_cols).drop("_year")


def movie_features(movies: DataFrame) -> DataFrame:
    """Return each movie's title, release year, and genres as text, list and flags."""
    return with_release_year(movies).select(
        "movie_id",
        "title",
        "release_year",
        "year_imputed",
        genre_text().alias("genres"),
        genre_tokens().alias("genre_list"),
        genre_flag_list().alias("genre_flags"),
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """Return `movie_id` and `genres`, the only movie features used for retrieval."""
    return movies.select("movie_id", genre_text().alias("genres"))


def user_features(users: DataFrame) -> DataFrame:
    """Add `age_bucket` to each user profile, using fixed age bands."""
    return users.withColumn("age_bucket", age_band())


def enrich_ratings(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Add the user profile, movie features, binary label and time features to every rating."""
    catalog = movie_features(movies).select(
        "movie_id", "title", "release_year", "genres"
    )
    derived_cols = {
        "label": binary_label(),
        "hour_of_day": hour_of_day("rated_at"),
        "day_of_week": day_of_week("rated_at"),
    }
    return (
        ratings.transform(join_lookup, users, "user_id")
        .transform(join_lookup, catalog, "movie_id", like=ratings)
        .select(
            *ratings.columns,
            *PROFILE_COLUMNS,
            "zip_code",
            "title",
            "release_year",
            "genres"
        )
        .withColumns(derived_cols)
    )


def build_examples(
    labelled: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    rules: LabelRules = LabelRules(),
) -> DataFrame:
    """Build examples from likes and dislikes, preserving the `split` column if present.

    Unknown users get a null profile, and unknown movies get the genre `unknown`.
    """
    passthrough_cols = ["split"] if "split" in labelled.columns else []
    return (
        labelled.transform(
            join_lookup, users.select("user_id", *PROFILE_COLUMNS), "user_id"
        )
        .transform(join_lookup, movie_genres(movies), "movie_id", like=labelled)
        .fillna({"genres": NO_GENRE})
        .withColumn("label", binary_label(rules))
        .selectExpr(*passthrough_cols, *EXAMPLE_COLUMNS)
    )
