"""Sync the stored books and their volumes with a stream of catalogue updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from foliomill.jobs.books import BookStore
from foliomill.sources.file_trees import list_files
from foliomill.streaming.job import StreamJob


class CatalogueSync(StreamJob):
    """Merges a stream with the ``catalogue_updates`` schema into ``store``, a :class:`BookStore`.

    The first run bootstraps the store from ``catalogue`` and ``files``. Each batch then updates
    both tables atomically in one version. The store ignores duplicate and stale updates, so
    replayed or late batches are safe.

    ``files`` is a DataFrame or, preferably, the path of the text folder. A folder is listed once,
    and each batch reads only the files for the books it updates.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        catalogue: DataFrame,
        files: DataFrame | str,
    ):
        super().__init__(spark, target)
        self.store = BookStore(spark, f"{target}/store")
        self._catalogue = catalogue
        self._files = files
        self._texts = (
            (list_files(spark, files), files)
            if isinstance(files, str)
            else (files, None)
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        if not self.store.is_loaded():
            self.store.load(self._catalogue, self._files)
        return super().start(stream_df, interval)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.merge(batch_df, *self._texts)

    def result(self) -> DataFrame:
        """Return each book's latest update ID and counts from both tables, even if deleted."""
        count_columns = ["n_records", "n_volumes", "claimed_volumes", "n_pages"]
        books_df = self.store.updates().join(
            self.store.holdings(), "identifier", "full"
        )
        return books_df.fillna(0, count_columns).select(
            "identifier", "update_id", *count_columns
        )
