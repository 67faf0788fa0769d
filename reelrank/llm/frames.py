"""DataFrame utilities shared by the corpus operators."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.runtime import BROADCAST_BYTES, get_checkpoint_dir
from reelrank.sources.files import ManagedFolder, create_scratch_folder
from reelrank.sources.tables import write_table

KEYS_PER_WORD = 4
MAX_FILTER_WORDS = BROADCAST_BYTES // 32
ARROW_BATCH_BYTES_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "2m")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    By default, a batch of texts uses tens of megabytes of off-heap memory in both the JVM and the
    Python worker, and their allocators are slow to release it.
    """
    conf_key, default_size = ARROW_BATCH_BYTES_CONF
    spark.conf.set(conf_key, spark.conf.get(conf_key, default_size))


def store(frame: DataFrame) -> DataFrame:
    """Materialize `frame` as Parquet in the shared folder, so it survives executor loss.

    Unlike a checkpoint, this supports column pruning and gives Spark size statistics.
    """
    return write_table(frame, create_scratch_folder(frame.sparkSession), "rows")


class IterationCheckpointer:
    """Checkpoints each iteration's DataFrame, then deletes the previous checkpoint."""

    def __init__(self):
        self._held: ManagedFolder | None = None

    def store(self, frame: DataFrame) -> DataFrame:
        """Materialize `frame` like `store`, invalidating the DataFrame from the previous call."""
        folder = ManagedFolder(
            frame.sparkSession, get_checkpoint_dir(frame.sparkSession), "reelrank"
        )
        folder.remove_at_exit()
        checkpoint_df = write_table(frame, folder.path, "rows")
        if self._held:
            self._held.remove()
        self._held = folder
        return checkpoint_df


def unique_column_name(frame: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `frame`."""
    existing_names = {column.lower() for column in frame.columns}
    while name in existing_names:
        name += "_"
    return name


def one_per_key(frame: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per `key`, deduplicating both before and after the shuffle."""
    row_number_col = unique_column_name(frame, "copy")
    numbered_df = frame.withColumn(
        row_number_col, F.row_number().over(Window.partitionBy(key).orderBy(key))
    )
    return numbered_df.filter(F.col(row_number_col) == 1).drop(row_number_col)


def screen(
    frame: DataFrame,
    wanted: DataFrame,
    key: str,
    count: int = 1 << 20,
    how: str = "left_semi",
) -> DataFrame:
    """Prefilter `frame` without shuffling it, dropping most rows whose `key` is not in `wanted`.

    Call this before the exact join. Keys are hashed into a bitmap sized for `count` keys and capped
    at the broadcast limit; the false positive rate rises as the bitmap fills. If `how` is
    `left_anti`, returns the rows that would otherwise be dropped.
    """
    key_hash = F.xxhash64(key)
    num_words = min(max(count // KEYS_PER_WORD, 1), MAX_FILTER_WORDS)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(num_words))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    word_col = unique_column_name(frame, "word")
    bits_col = unique_column_name(frame, "bits")
    bitmap_df = wanted.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    is_set = (word_index == F.col(word_col)) & (
        F.col(bits_col).bitwiseAND(bit_mask) != 0
    )
    return frame.join(F.broadcast(bitmap_df), is_set, how)
