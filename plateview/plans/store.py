"""The profile store: profiles, their positioned history and a search index.

Building profiles is the one expensive step (a shuffle of every row by
restaurant id); list, map and detail queries then read the stored tables,
where filters on ``camis``, ``boro`` or ``zipcode`` reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateview.operators.bulk import profile_texts
from plateview.operators.profiles import fold_profiles, history_entries, nest_history
from plateview.operators.textmatch import gram_frequencies, text_index
from plateview.session import join_null_safe, path_exists, scratch_path


# Places that a restaurant's rows are dealt out to.
SHARES = 4


@dataclass(frozen=True)
class ProfileStore:
    """Location of a built store.

    ``root/profiles`` holds one row of scalars per restaurant, ``root/history``
    one row per history entry with its list position, and ``root/text_index``
    with ``root/gram_freq`` the q-gram index of the searchable texts.
    """

    root: str

    @property
    def profiles_path(self) -> str:
        return f"{self.root}/profiles"

    @property
    def history_path(self) -> str:
        return f"{self.root}/history"

    @property
    def text_index_path(self) -> str:
        return f"{self.root}/text_index"

    @property
    def gram_freq_path(self) -> str:
        return f"{self.root}/gram_freq"

    def profiles(self, spark: SparkSession) -> DataFrame:
        """Stored profiles with ``list_grade``, ``latest`` and ``history_size``."""
        return spark.read.parquet(self.profiles_path)

    def history(self, spark: SparkSession) -> DataFrame:
        """Stored history entries: camis, pos and the nine entry fields."""
        return spark.read.parquet(self.history_path)

    def nested(self, spark: SparkSession, ids: DataFrame | None = None, only: Column | None = None) -> DataFrame:
        """Profiles with their ``violations`` array, for the restaurants in ``ids`` or passing ``only``.

        Both narrow the rows before the arrays are gathered, so only the wanted
        restaurants are assembled. ``ids`` is a frame with a camis column;
        ``only`` is a condition on camis, which reaches both Parquet scans.
        """
        profiles, history = self.profiles(spark), self.history(spark)
        if only is not None:
            profiles, history = profiles.where(only), history.where(only)
        if ids is not None:
            keys = ids.select("camis").distinct()
            profiles = join_null_safe(profiles, keys, ["camis"], "left_semi")
            history = join_null_safe(history, keys, ["camis"], "left_semi")
        return nest_history(profiles, history)

    def text_index(self, spark: SparkSession) -> DataFrame:
        """Stored q-gram index of the searchable texts: camis and gram."""
        return spark.read.parquet(self.text_index_path)

    def has_search_index(self, spark: SparkSession) -> bool:
        """Whether the store's search index has been written."""
        return path_exists(spark, f"{self.gram_freq_path}/_SUCCESS")

    def search_index(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """The text index and its gram frequencies, built on first use if missing."""
        if not self.has_search_index(spark):
            write_search_index(spark, self, full_text_index(self.profiles(spark)))
        return self.text_index(spark), spark.read.parquet(self.gram_freq_path)


def full_text_index(stored_profiles: DataFrame) -> DataFrame:
    """The q-gram index of every stored profile's searchable texts."""
    return text_index(profile_texts(stored_profiles), "camis")


def write_search_index(spark: SparkSession, store: ProfileStore, index: DataFrame) -> None:
    """Write the text index and its gram frequencies into the store.

    What an interrupted write has left there is replaced.
    """
    index.write.mode("overwrite").parquet(store.text_index_path)
    gram_frequencies(store.text_index(spark)).write.mode("overwrite").parquet(store.gram_freq_path)


def spread(rows: DataFrame) -> DataFrame:
    """Rows spread over the cluster's cores when the input has fewer splits than that.

    A large input already has many more splits than cores and is left alone;
    a small one read from a single file would otherwise keep the map side of
    both aggregations in one or two tasks. A restaurant's rows go to at most
    ``SHARES`` places, by their date: so most of them combine before the next
    shuffle, and no task takes all rows of a large restaurant.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() >= cores:
        return rows
    return rows.repartition("camis", F.pmod(F.xxhash64("inspection_date"), F.lit(SHARES)))


@dataclass(frozen=True)
class LazyProfileStore(ProfileStore):
    """A store whose tables are built from cleaned rows the first time each is read.

    A job that only needs profile scalars never pays for the history ranking or
    the text index; each table is written once, then read like any store.
    """

    clean_rows: Callable[[], DataFrame] | None = field(default=None, compare=False, repr=False)

    def profiles(self, spark: SparkSession) -> DataFrame:
        if not path_exists(spark, f"{self.profiles_path}/_SUCCESS"):
            fold_profiles(self.clean_rows()).sortWithinPartitions("camis").write.mode("overwrite").parquet(self.profiles_path)
        return super().profiles(spark)

    def history(self, spark: SparkSession) -> DataFrame:
        if not path_exists(spark, f"{self.history_path}/_SUCCESS"):
            history_entries(spread(self.clean_rows())).sortWithinPartitions(
                "camis", "pos"
            ).write.mode("overwrite").parquet(self.history_path)
        return super().history(spark)


_BUILT: dict[tuple, ProfileStore] = {}


def input_signature(spark: SparkSession, path: str) -> tuple:
    """Identity of an input on any file system: its path, and its files' sizes and modification times."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(place):
        return (path,)
    found = [(f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files.listStatus(place)]
    return (path, *sorted(found))


def store_for(spark: SparkSession, key: str, clean_rows) -> ProfileStore:
    """The store of the input at ``key`` for this session; its tables build on first read.

    ``clean_rows`` is a zero-argument callable returning the cleaned rows; it is
    only called for tables not yet built from the same unchanged input.
    """
    sig = (spark.sparkContext.applicationId, input_signature(spark, key))
    store = _BUILT.get(sig)
    if store is None:
        store = LazyProfileStore(scratch_path(spark, "store"), clean_rows)
        _BUILT[sig] = store
    return store
