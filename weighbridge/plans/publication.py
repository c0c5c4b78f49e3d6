"""Weekly jobs that publish the five tables for the public map and dashboard, together or individually."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime
from functools import cache, partial, reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct

from weighbridge import fields
from weighbridge.functions.numbers import total
from weighbridge.operators import counties, layers, reports
from weighbridge.operators.facilities import DROP_OFF, TONS_DIVERTED, TONS_RECYCLED
from weighbridge.operators.registry import GALLONS, SITE_KEY
from weighbridge.plans.inputs import Inputs
from weighbridge.season import REPORTING_YEAR, RUN_DATE
from weighbridge.session import in_background, run_concurrently
from weighbridge.sources.files import Journal
from weighbridge.sources.store import Store
from weighbridge.sources.workspace import checkpoint, stage

log = logging.getLogger(__name__)

# Published tables in load order, each mapped to the column summed for its control total.
CONTROL_COLUMNS = {
    "facilities": TONS_DIVERTED,
    "counties": "county_wide_msw_diverted_total",
    "materials_recycled": "amount",
    "materials_composted": "amount",
    "statewide": "statewide_msw_diverted_total",
}
_MATERIAL_TABLES = {
    "materials_recycled": fields.RECYCLED,
    "materials_composted": fields.COMPOSTED,
}
# Inputs to the published tables other than the reports.
_OTHER_INPUTS = (
    "facility_sheet",
    "used_oil_sheet",
    "county_boundaries",
    "county_display_shapes",
    "layer_fields",
)
_FACILITY_COLUMNS = (
    *SITE_KEY,
    "id_",
    "facility_name",
    "facility_type",
    "type_filter",
    "class",
    "status",
    "county_name",
    "address",
    "phone_no_",
    "website",
    DROP_OFF,
    "latitude",
    "longitude",
    TONS_DIVERTED,
    TONS_RECYCLED,
    GALLONS,
    "last_updated",
)


def build_layer(
    name: str, inputs: Inputs, current_df: DataFrame, year: int, run_date: date
) -> DataFrame:
    """Build the DataFrame for one published table, with all the columns that its job produces."""
    match name:
        case "facilities":
            return layers.facility_layer(
                inputs.located(), inputs.county_index, current_df, year, run_date
            )
        case "counties":
            return layers.county_layer(
                counties.summaries(current_df), inputs.table("county_display_shapes")
            )
        case "materials_recycled":
            return layers.material_layer(current_df, fields.RECYCLED)
        case "materials_composted":
            return layers.material_layer(current_df, fields.COMPOSTED)
        case "statewide":
            return layers.statewide_layer(current_df)
    raise ValueError(
        f"The published tables are {', '.join(CONTROL_COLUMNS)}, not {name}"
    )


@dataclass(frozen=True)
class RunConfig:
    """Parameters of a publication run. Dates and timestamps are in ISO format."""

    run_id: str
    data_dir: str
    snapshot_folder: str
    year: int
    run_date: str
    started_at: str


class Publication:
    """A publication run that can be interrupted at any point and resumed by another process.

    A run first snapshots the current reports and its other inputs, then derives all five tables from the snapshot.
    Each table is replaced atomically by a commit tagged with the run id. That commit also marks the load as complete,
    so the data and the load status stay consistent. A table that was written but not yet committed is not recomputed.
    """

    def __init__(self, store: Store, run: RunConfig):
        self.store = store
        self.run = run

    @classmethod
    def begin(
        cls, inputs: Inputs, store: Store, year: int, run_date: date
    ) -> "Publication":
        """Snapshot the inputs and record the run. Raises before writing anything if report columns are missing."""
        run_id = uuid.uuid4().hex
        started_at = datetime.now(UTC)
        snapshot_folder = f"{store.folder}/_snapshots/{run_id}"
        duplicates_df = reports.duplicated_years(inputs.submitted)

        def snapshot_table(name: str) -> None:
            df = inputs.current if name == "current_reports" else inputs.table(name)
            df.write.parquet(f"{snapshot_folder}/{name}.parquet")

        run_concurrently(
            store.spark,
            *(
                partial(snapshot_table, name)
                for name in ("current_reports", *_OTHER_INPUTS)
            ),
            partial(store.table("duplicate_reports").replace, duplicates_df),
        )
        run = RunConfig(
            run_id,
            inputs.data_dir,
            snapshot_folder,
            year,
            run_date.isoformat(),
            started_at.isoformat(),
        )
        _get_run_journal(store).add(asdict(run))
        return cls(store, run)

    @classmethod
    def reopen(cls, store: Store) -> "Publication":
        """Restore the most recently started run using only persisted state."""
        record = _get_run_journal(store).last()
        if record is None:
            raise FileNotFoundError(f"No publication has begun in {store.folder}")
        return cls(store, RunConfig(**record))

    def pending(self) -> list[str]:
        """Return the names of the tables that this run has not loaded yet."""
        return [
            name for name, row_count in self._rows_loaded().items() if row_count is None
        ]

    def complete(self, on_loaded: Callable[[str, int], None] | None = None) -> None:
        """Load the pending tables, call ``on_loaded`` with each name and row count, and append the run summary.

        Tables are built concurrently, and shared intermediate results are computed once. Each table is committed as
        soon as it and all tables before it are written.
        """
        snapshot = Inputs(self.store.spark, self.run.snapshot_folder)
        pending_tables = self.pending()
        current_df = snapshot.table("current_reports")

        @_memoize
        def get_materials() -> DataFrame:
            return checkpoint(
                layers.material_layer(current_df, *_MATERIAL_TABLES.values())
            )

        @_memoize
        def get_published_fields() -> DataFrame:
            """Return one row per published column as a local relation, so lookups do not trigger a Spark job."""
            fields_df = snapshot.layer_fields.filter(
                col("layer_name").isin(*CONTROL_COLUMNS)
            )
            return snapshot.spark.createDataFrame(
                fields_df.select("field_id", "layer_name", "field_name").toArrow()
            )

        def build_table(name: str) -> DataFrame:
            if name in _MATERIAL_TABLES:
                layer_df = (
                    get_materials()
                    .filter(col("family") == _MATERIAL_TABLES[name].name)
                    .drop("family")
                )
            else:
                layer_df = build_layer(
                    name,
                    snapshot,
                    current_df,
                    self.run.year,
                    date.fromisoformat(self.run.run_date),
                )
            return layers.align_to_layer_schema(layer_df, get_published_fields(), name)

        def prepare_table(name: str) -> Callable[[], int]:
            return self.store.table(name).prepare_replacement(
                partial(build_table, name), self.run.run_id
            )

        with in_background(
            snapshot.spark, *(partial(prepare_table, name) for name in pending_tables)
        ) as futures:
            for name, future in zip(pending_tables, futures):
                commit = future.result()
                row_count = commit()
                if on_loaded:
                    on_loaded(name, row_count)
        self.store.table("run_summaries").append(self._summary(), tag=self.run.run_id)

    def _rows_loaded(self) -> dict[str, int | None]:
        return {
            name: self.store.table(name).rows_written_by(self.run.run_id)
            for name in CONTROL_COLUMNS
        }

    def _summary(self) -> DataFrame:
        started_at = datetime.fromisoformat(self.run.started_at)
        return build_run_summary(
            self.store.spark, self.run.run_id, started_at, self._rows_loaded()
        )


def _memoize(compute: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Wrap ``compute`` so it runs once, on first use. Concurrent callers block and receive the same DataFrame."""
    lock, cached_compute = Lock(), cache(compute)

    def wrapper() -> DataFrame:
        with lock:
            return cached_compute()

    return wrapper


def _get_run_journal(store: Store) -> Journal:
    return Journal(store.spark, f"{store.folder}/_runs")


def _load_layer(layer_df: DataFrame, name: str, inputs: Inputs, store: Store) -> None:
    row_count = store.table(name).replace(
        layers.align_to_layer_schema(layer_df, inputs.layer_fields, name)
    )
    log.info("Loaded %d rows into %s", row_count, name)


def build_run_summary(
    spark: SparkSession, run_id: str, started_at: datetime, rows_loaded: dict[str, int]
) -> DataFrame:
    """Build one row per output table with its row count and the run's start time, end time (now) and duration."""
    ended_at = datetime.now(UTC)
    row_count_structs = (
        struct(
            lit(name).alias("table_name"),
            lit(row_count).cast("bigint").alias("rows_loaded"),
        )
        for name, row_count in rows_loaded.items()
    )
    return spark.range(1, numPartitions=1).select(
        lit(run_id).alias("run_id"),
        lit(started_at).alias("started_at"),
        lit(ended_at).alias("ended_at"),
        lit((ended_at - started_at).total_seconds()).alias("duration_seconds"),
        inline(array(*row_count_structs)),
    )


def _compute_control_total(store: Store, name: str) -> DataFrame:
    aggregations = [
        count("*").alias("rows_loaded"),
        total(CONTROL_COLUMNS[name]).alias("control_total"),
    ]
    return store.table(name).read().select(lit(name).alias("table_name"), *aggregations)


def compute_control_totals(store: Store) -> DataFrame:
    """Read each published table back from storage and compute its row count and control total."""
    return reduce(
        DataFrame.unionByName,
        (_compute_control_total(store, name) for name in CONTROL_COLUMNS),
    )


def publish_all(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = REPORTING_YEAR,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Overwrite all five published tables from one snapshot of the reports and return their control totals."""
    store = Store(spark, output)
    Publication.begin(Inputs(spark, data_dir), store, year, run_date).complete()
    return compute_control_totals(store)


def resume(spark: SparkSession, output: str) -> DataFrame:
    """Resume the latest publication in ``output`` and return control totals with a ``loaded_after_restart`` flag."""
    publication = Publication.reopen(Store(spark, output))
    pending_tables = publication.pending()
    publication.complete()
    return compute_control_totals(publication.store).withColumn(
        "loaded_after_restart", col("table_name").isin(pending_tables)
    )


def load_audit(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORTING_YEAR,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Count the rows that a publication would load into each table, without publishing anything."""
    inputs = Inputs(spark, data_dir)
    # Row counts depend on which reports are current, not on their numeric values, so skip staging those columns.
    null_columns = dict.fromkeys(
        fields.number_columns(inputs.current.columns), lit(None).cast("double")
    )
    current_df = stage(inputs.current.drop(*null_columns)).withColumns(null_columns)
    count_dfs = (
        build_layer(name, inputs, current_df, year, run_date).select(
            lit(name).alias("table_name"), count("*").alias("rows_loaded")
        )
        for name in CONTROL_COLUMNS
    )
    return reduce(DataFrame.unionByName, count_dfs)


def truncate_and_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table_name: str = "facilities",
    year: int = REPORTING_YEAR,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Overwrite one published table between weekly runs and return its control total."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output)
    _load_layer(
        build_layer(table_name, inputs, inputs.current, year, run_date),
        table_name,
        inputs,
        store,
    )
    return _compute_control_total(store, table_name)


def _publish_layer(
    name: str,
    inputs: Inputs,
    output: str | None,
    year: int = REPORTING_YEAR,
    run_date: date = RUN_DATE,
) -> DataFrame:
    layer_df = checkpoint(build_layer(name, inputs, inputs.current, year, run_date))
    _load_layer(layer_df, name, inputs, Store(inputs.spark, output))
    return layer_df


def facility_map_layer(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = REPORTING_YEAR,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish open sites that have coordinates, with their county, tonnage for the year and latest details."""
    return _publish_layer(
        "facilities", Inputs(spark, data_dir), output, year, run_date
    ).select(*_FACILITY_COLUMNS)


def county_map_layer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each county's annual tonnage, recycling rate and boundary; return the bounding box without the shape."""
    return _publish_layer("counties", Inputs(spark, data_dir), output).drop("shape")


def materials_recycled(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the in-state municipal tonnage handled by recyclers, per year and material."""
    return layers.with_flat_point(
        _publish_layer("materials_recycled", Inputs(spark, data_dir), output)
    )


def materials_composted(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the in-state municipal tonnage received by composters, per year and material."""
    return layers.with_flat_point(
        _publish_layer("materials_composted", Inputs(spark, data_dir), output)
    )


def statewide_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the statewide annual tonnage, recycling rate and uncontaminated share of recycling."""
    return layers.with_flat_point(
        _publish_layer("statewide", Inputs(spark, data_dir), output)
    )
