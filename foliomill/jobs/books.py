"""Ingest a book catalogue and its text files into tables keyed by identifier."""

import json
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foliomill.errors import UndecodableVolumeError
from foliomill.functions.volumes import size_or_zero
from foliomill.operators import books
from foliomill.operators.frames import latest_rows, create_literal_df
from foliomill.operators.joins import join_lookup
from foliomill.schemas import CATALOGUE_SCHEMA
from foliomill.sources import filesystem
from foliomill.sources.catalogue import read_catalogue
from foliomill.sources.file_trees import read_listed_files, read_volume_files
from foliomill.sources.keyed import KeyedTable, Keys, bucket_by_identifier
from foliomill.sources.scratch import materialize, scratch_scope
from foliomill.sources.versions import Versions

_BOOKS_PER_BUCKET = 2000
_MIN_BUCKETS, _MAX_BUCKETS = 8, 16384
_LAYERS_FILE = "layers.json"
_UPDATE_ORDER_COLUMNS = ["updated_at", "update_id"]
_UPDATES_SCHEMA = "identifier string, updated_at timestamp, update_id bigint, layer int"


class _Layer(NamedTuple):
    """A layer's storage version and the number of merges it contains."""

    version: int
    n_merges: int


class BookStore:
    """Versioned storage for a collection's ``books`` and ``volumes`` tables.

    Both tables are committed atomically in one new version. Readers see the previous version until
    a load or merge succeeds.

    A load writes a base layer. A merge writes a small delta layer with only the changed books,
    which supersedes their rows in earlier layers and avoids rewriting the collection's text.
    Layers with equal merge counts are compacted, so the layer count grows logarithmically.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._versions = Versions(spark, root)

    def is_loaded(self) -> bool:
        """Return whether a load has ever succeeded."""
        return self._versions.newest() >= 0

    def load(
        self,
        catalogue: DataFrame,
        files: DataFrame | str,
        strict: bool = False,
        file_format: str = "parquet",
    ) -> None:
        """Overwrite both tables with ``catalogue`` and its volume ``files`` (DataFrame or folder).

        In ``strict`` mode, an undecodable volume aborts the load before anything is written to the
        store. Otherwise it is stored without pages and listed in :meth:`undecodable_files`.
        """
        with scratch_scope():
            matcher = books.VolumeMatcher(catalogue)
            if isinstance(files, str):
                decoded = read_volume_files(
                    self._spark, files, matcher.decode, keep_empty=False
                )
            else:
                decoded = materialize(matcher.decode(files))
            if strict and (
                invalid_file := _find_undecodable_files(decoded)
                .orderBy("file_name")
                .first()
            ):
                raise UndecodableVolumeError(
                    f"not a JSON list of pages: {invalid_file.file_name}"
                )
            tables = {
                "books": matcher.counted(decoded),
                "volumes": matcher.volumes(decoded),
            }
            self._publish(tables, [], 0, matcher.n_records, file_format)

    def merge(
        self, updates: DataFrame, files: DataFrame, text_folder: str | None = None
    ) -> None:
        """Upsert or delete whole books, along with their volumes from ``files``.

        If ``text_folder`` is given, ``files`` is its file listing and only the changed books' files
        are read. The latest update per book is tracked, including deletes, and older updates are
        ignored. Merges are therefore idempotent and independent of batching and order.
        """
        with scratch_scope():
            layers = self._layers()
            changes = materialize(
                self._news_among(books.latest_updates(updates), layers)
            )
            if changes.isEmpty():
                return
            delta_tables = _build_layer_tables(changes, files, text_folder)
            layers_to_compact, n_merges = [], 1
            while 0 < layers[-1].n_merges <= n_merges:
                n_merges += layers[-1].n_merges
                layers_to_compact.append(layers.pop())
            if layers_to_compact:
                changed_ids = changes.select("identifier")
                for name, df in delta_tables.items():
                    unchanged = join_lookup(
                        self._rows(name, layers_to_compact),
                        changed_ids,
                        ["identifier"],
                        "anti",
                    )
                    delta_tables[name] = unchanged.unionByName(
                        df, allowMissingColumns=True
                    )
            file_format = self._table("books", layers[0]).file_format
            self._publish(
                delta_tables,
                layers,
                n_merges,
                delta_tables["updates"].count(),
                file_format,
            )

    def books(self, identifiers: Keys | None = None) -> DataFrame:
        """Return catalogue records with ``number_of_volumes``, optionally filtered by key."""
        return self._rows("books", self._layers(), identifiers)

    def volumes(self, identifiers: Keys | None = None) -> DataFrame:
        """Return ``(identifier, number, text_lines, file_name)`` per record and matching file."""
        return self._rows("volumes", self._layers(), identifiers)

    def updates(self) -> DataFrame:
        """Return each book's latest ``(identifier, updated_at, update_id)`` since the last load."""
        return self._latest_updates(self._layers()).drop("layer")

    def undecodable_files(self) -> DataFrame:
        """Return the names of matched files that could not be decoded."""
        return _find_undecodable_files(self.volumes())

    def report(self) -> dict[str, int]:
        """Return the book and volume counts."""
        return books.ingest_report(self.books()).first().asDict()

    def fetch(self, table: str, *identifiers: str) -> DataFrame:
        """Look up a few identifiers in ``books`` or ``volumes``, reading only their buckets."""
        return self._rows(table, self._layers(), identifiers)

    def holdings(self, identifiers: Keys | None = None) -> DataFrame:
        """Summarize each book's records, declared volume count, and stored volumes and pages."""
        records = self.books(identifiers).select(
            "identifier",
            F.lit(1).alias("n_records"),
            F.col("number_of_volumes").alias("claimed_volumes"),
            F.get("title", 0).alias("title"),
        )
        n_pages = size_or_zero(F.col("text_lines.page")).alias("n_pages")
        volumes = self.volumes(identifiers).select(
            "identifier", F.lit(1).alias("n_volumes"), n_pages
        )
        count_columns = ["n_records", "n_volumes", "claimed_volumes", "n_pages"]
        return (
            records.unionByName(volumes, allowMissingColumns=True)
            .groupBy("identifier")
            .agg(
                *[F.sum(name).alias(name) for name in count_columns],
                F.min("title").alias("first_title"),
            )
            .fillna(0, count_columns)
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return the request count and holdings for each requested ``identifier``."""
        request_counts = materialize(
            requests.filter(F.isnotnull("identifier"))
            .groupBy("identifier")
            .agg(F.count("*").alias("n_requests"))
        )
        joined = request_counts.join(
            self.holdings(request_counts).drop("claimed_volumes"), "identifier", "left"
        )
        return joined.fillna(0)

    def superseded_folders(self) -> list[str]:
        """List obsolete version folders, which can be deleted once no reader needs them."""
        return self._versions.superseded(
            keep=[layer.version for layer in self._layers()]
        )

    def _layers(self) -> list[_Layer]:
        layers_json = filesystem.read_text(
            self._spark, self._versions.current(_LAYERS_FILE)
        )
        return [_Layer(*layer) for layer in json.loads(layers_json)]

    def _table(self, name: str, layer: _Layer) -> KeyedTable:
        return KeyedTable(self._spark, f"{self._versions.folder(layer.version)}/{name}")

    def _stacked(self, name: str, layers: list[_Layer], keys: Keys | None) -> DataFrame:
        layer_dfs = (
            self._table(name, layer)
            .rows(keys)
            .withColumn("layer", F.lit(layer.version))
            for layer in layers
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), layer_dfs
        )

    def _latest_updates(
        self, layers: list[_Layer], keys: Keys | None = None
    ) -> DataFrame:
        if delta_layers := [layer for layer in layers if layer.n_merges]:
            return latest_rows(
                self._stacked("updates", delta_layers, keys), ["identifier"], ["layer"]
            )
        return create_literal_df(self._spark, [], _UPDATES_SCHEMA)

    def _rows(
        self, name: str, layers: list[_Layer], keys: Keys | None = None
    ) -> DataFrame:
        """Read a table across ``layers``, excluding rows superseded by a later layer."""
        df = self._stacked(name, layers, keys)
        if len(layers) > 1:
            latest_updates = self._latest_updates(layers, keys)
            latest_layers = latest_updates.selectExpr(
                "identifier", "layer AS last_layer"
            )
            df = join_lookup(df, latest_layers, ["identifier"], "left")
            df = df.filter("last_layer IS NULL OR last_layer = layer")
        return df.drop("layer", "last_layer")

    def _news_among(self, updates: DataFrame, layers: list[_Layer]) -> DataFrame:
        """Keep only updates newer than the last one applied to the same book, if any."""
        updates = materialize(updates)
        applied = self._latest_updates(layers, updates).select(
            "identifier", F.struct(*_UPDATE_ORDER_COLUMNS).alias("applied")
        )
        is_newer = F.isnull("applied") | (
            F.struct(*_UPDATE_ORDER_COLUMNS) > F.col("applied")
        )
        return (
            updates.join(applied, "identifier", "left").filter(is_newer).drop("applied")
        )

    def _publish(
        self,
        tables: dict[str, DataFrame],
        retained_layers: list[_Layer],
        n_merges: int,
        n_books: int,
        file_format: str,
    ) -> None:
        n_buckets = min(max(n_books // _BOOKS_PER_BUCKET, _MIN_BUCKETS), _MAX_BUCKETS)
        version = self._versions.begin()
        folder = self._versions.folder(version)
        for name, df in tables.items():
            bucket_by_identifier(df, f"{folder}/{name}", n_buckets, file_format)
        layers_json = json.dumps([*retained_layers, _Layer(version, n_merges)])
        filesystem.write_text(self._spark, f"{folder}/{_LAYERS_FILE}", layers_json)
        self._versions.commit(version)


def ingest_books(
    spark: SparkSession,
    catalogue_path: str,
    text_folder: str,
    target: str,
    strict: bool = False,
    schema: StructType = CATALOGUE_SCHEMA,
) -> dict[str, int]:
    """Load a JSON catalogue and a folder of volume files into the :class:`BookStore` at ``target``.

    The whole catalogue is read before anything is written. Fields not declared in ``schema`` are
    preserved in the ``undeclared`` column. Returns the book and volume counts.
    """
    store = BookStore(spark, target)
    with scratch_scope():
        store.load(read_catalogue(spark, catalogue_path, schema), text_folder, strict)
    return store.report()


def _find_undecodable_files(volumes: DataFrame) -> DataFrame:
    return volumes.filter(F.isnull("text_lines.page")).select("file_name").distinct()


def _build_layer_tables(
    changes: DataFrame, files: DataFrame, text_folder: str | None
) -> dict[str, DataFrame]:
    """Build the tables of a delta layer from the materialized ``changes``."""
    matcher = books.VolumeMatcher(
        changes.filter("NOT is_deleted").drop("is_deleted", *_UPDATE_ORDER_COLUMNS)
    )
    if text_folder is None:
        decoded = materialize(matcher.decode(files))
    else:
        decoded = read_listed_files(
            matcher.match_names(files), text_folder, matcher.decode
        )
    return {
        "books": matcher.counted(decoded),
        "volumes": matcher.volumes(decoded),
        "updates": changes.select("identifier", *_UPDATE_ORDER_COLUMNS),
    }
