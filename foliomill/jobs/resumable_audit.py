"""Audit an archive in checkpointed batches, so the job can be restarted at any point."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.functions.numbers import total
from foliomill.functions.paths import title_folder
from foliomill.operators import audit
from foliomill.schemas import FAULTS_SCHEMA, LONG, METRICS_SCHEMA, STRING, build_schema
from foliomill.sources import file_trees
from foliomill.sources.tables import read_parquet, replace_table
from foliomill.sources.versions import Versions

FILES_PER_PORTION = 200_000

_COUNTS = (*audit.REPORT_COLUMNS, "total_words")
_SCHEMAS = {
    "outcomes": build_schema(
        METRICS_SCHEMA, kind=STRING, parse_error=FAULTS_SCHEMA[1:]
    ),
    "counts": build_schema(title_code=STRING, **dict.fromkeys(_COUNTS, LONG)),
}


class ResumableAudit:
    """Audits ``data_folder`` in batches (portions), writing each to a subfolder of ``target``.

    Each batch writes its per-file outcomes and per-newspaper counts, and is then committed.
    Pending work is always the file listing minus the files in committed batches, so a restart
    may use different batch boundaries and picks up any files added in the meantime.
    """

    def __init__(self, spark: SparkSession, data_folder: str, target: str):
        self._spark = spark
        self._data_folder = data_folder
        self._portions = Versions(spark, target)

    def run(self, files_per_portion: int = FILES_PER_PORTION) -> int:
        """Audit all files not yet in a committed batch and return the number of new batches."""
        pending_batches = self.pending_portions(files_per_portion)
        for batch in pending_batches:
            self.record_portion(self.write_portion(batch))
        return len(pending_batches)

    def pending_portions(
        self, files_per_portion: int = FILES_PER_PORTION
    ) -> list[DataFrame]:
        """List the unprocessed files in evenly sized batches, regardless of newspaper size."""
        listing = file_trees.list_xml_files(self._spark, self._data_folder)
        # Force a sort-merge join: file names compress so well that Spark would broadcast millions.
        pending_df = listing.join(
            self._finished("outcomes").hint("merge"), "file_name", "anti"
        )
        return file_trees.split_listing_into_batches(pending_df, files_per_portion)

    def write_portion(self, listing: DataFrame) -> int:
        """Audit the listed files and return the batch ID. The output is ignored until committed."""
        batch_id = self._portions.begin()
        folder = self._portions.folder(batch_id)
        audited_df = audit.audit_files(
            file_trees.read_file_batch(listing, self._data_folder)
        )
        outcomes = replace_table(
            audited_df.select(*audit.OUTCOME_COLUMNS), f"{folder}/outcomes"
        )
        total_words = total(F.when(audit.has_metrics(), F.col("word_count")))
        counts = outcomes.groupBy(
            title_folder(F.col("file_name")).alias("title_code")
        ).agg(*audit.report_counts(), total_words.alias("total_words"))
        counts.write.parquet(f"{folder}/counts")
        return batch_id

    def record_portion(self, batch_id: int) -> None:
        """Commit a batch that has been written."""
        self._portions.commit(batch_id)

    def metrics(self) -> DataFrame:
        """Return the metrics rows from all committed batches."""
        return audit.select_metrics(self._finished("outcomes"))

    def faults(self) -> DataFrame:
        """Return the pages with parse errors from all committed batches."""
        return audit.select_parse_errors(self._finished("outcomes"))

    def progress(self) -> DataFrame:
        """Sum the report counts and ``total_words`` per newspaper across all committed batches."""
        sums = [F.sum(name).alias(name) for name in _COUNTS]
        return self._finished("counts").groupBy("title_code").agg(*sums)

    def report(self) -> dict[str, int]:
        """Return the five run report counts, summed across all committed batches."""
        sums = [total(name).alias(name) for name in audit.REPORT_COLUMNS]
        return self._finished("counts").agg(*sums).first().asDict()

    def _finished(self, table: str) -> DataFrame:
        folders = map(self._portions.folder, self._portions.committed())
        return read_parquet(
            self._spark, _SCHEMAS[table], *(f"{f}/{table}" for f in folders)
        )
