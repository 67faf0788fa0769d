"""Load models from a path, detecting the storage format.

A retrieval model may be stored as vector tables, exported embeddings or saved towers. Any location
may also be a model registry directory, which resolves to its latest version.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelrank.models.movie_index import MovieIndex
from reelrank.models.ranker import Ranker
from reelrank.models.towers import Towers
from reelrank.operators.embeddings import Embeddings
from reelrank.operators.retrieval import Retriever, top_candidates
from reelrank.sources.dataset import Dataset
from reelrank.sources.files import Folder
from reelrank.sources.releases import ModelRegistry
from reelrank.sources.tables import read_table

ENTITIES = ("user", "movie")


def _from_numbered_columns(
    spark: SparkSession, model_dir: str, entity: str
) -> DataFrame:
    df = read_table(spark, model_dir, f"{entity}_embeddings")
    vector_cols = ", ".join(
        name for name in df.columns if name.startswith(f"{entity}_vector_")
    )
    return df.selectExpr(f"{entity}_id", f"array({vector_cols}) as embedding")


def find_retrieval_model(
    spark: SparkSession, location: str
) -> Embeddings | Towers | None:
    """Return the retrieval model at `location`, or None. Both model types implement `score`."""
    folder = Folder(spark, location)
    if folder.has("user_vectors.parquet"):
        return Embeddings(
            *(read_table(spark, location, f"{name}_vectors") for name in ENTITIES)
        )
    if folder.has("user_embeddings.parquet"):
        return Embeddings(
            *(_from_numbered_columns(spark, location, name) for name in ENTITIES)
        )
    if folder.has("tower_layers.parquet"):
        return Towers.load(spark, location)
    version = ModelRegistry(spark, location).latest()
    return version and find_retrieval_model(spark, version.model_dir)


def load_retrieval_model(spark: SparkSession, location: str) -> Embeddings | Towers:
    """Load the retrieval model at `location`, raising FileNotFoundError if there is none."""
    model = find_retrieval_model(spark, location)
    if model is None:
        raise FileNotFoundError(f"No retrieval model in {location}.")
    return model


def load_embeddings(
    spark: SparkSession, location: str, data: Dataset | None = None
) -> Embeddings:
    """Load embeddings from `location`, or use its towers to embed the users and movies in `data`."""
    model = load_retrieval_model(spark, location)
    if isinstance(model, Embeddings):
        return model
    if data is None:
        raise ValueError(
            f"{location} holds towers but no vectors; export its embeddings first."
        )
    return model.embeddings(data.users, data.movies)


def load_retriever(spark: SparkSession, index_dir: str | None) -> Retriever:
    """Load the cosine similarity index in `index_dir`, or use exact dot-product search if unset."""
    return MovieIndex.load(spark, index_dir) if index_dir else top_candidates


def _resolve_model_dir(spark: SparkSession, location: str, table: str) -> str:
    if Folder(spark, location).has(f"{table}.parquet"):
        return location
    if version := ModelRegistry(spark, location).latest():
        return version.model_dir
    raise FileNotFoundError(
        f"{location} holds neither a {table} table nor a published version."
    )


def load_towers(
    spark: SparkSession, location: str, towers: Sequence[str] = ENTITIES
) -> Towers:
    """Load the named `towers` from `location`, defaulting to both."""
    return Towers.load(
        spark, _resolve_model_dir(spark, location, "tower_layers"), towers
    )


def load_ranker(spark: SparkSession, location: str) -> Ranker:
    """Load the ranker from `location`."""
    return Ranker.load(spark, _resolve_model_dir(spark, location, "ranker_trees"))
