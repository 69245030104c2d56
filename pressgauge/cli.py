"""Command-line interface with one subcommand per job. Each prints the job's result table."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressgauge.execution import tune_shuffle_partitions
from pressgauge.ml.clustering import DEFAULT_CLUSTERS
from pressgauge.operators import backtest, enrichment
from pressgauge.operators.actors import HOME_COUNTRY
from pressgauge.operators.selection import Selection
from pressgauge.plans import (
    backfill,
    catch_up,
    compaction,
    cube,
    exploration,
    late_events,
    layers,
    matrices,
    pages,
    repair,
    rewording,
    training,
    withdrawal,
)
from pressgauge.plans.publishing import publish
from pressgauge.session import get_session
from pressgauge.sources import exports, files, inventory, schemas, training_files
from pressgauge.sources.codebook import DEFAULT_CODEBOOK, Codebook, StoredCodebook
from pressgauge.sources.deliveries import BATCH_COLUMN, RawEventStore
from pressgauge.sources.layers import BRONZE, GOLD, LayerStore, read_gold
from pressgauge.sources.warehouse import ExtractionSpec, Warehouse
from pressgauge.sources.wording import CodebookMismatchError
from pressgauge.streaming import jobs
from pressgauge.streaming.feed import read_feed

log = logging.getLogger("pressgauge")

MAX_DISPLAY_ROWS = 50

# These errors have actionable messages, so they are logged without a traceback.
USER_ERRORS = (
    FileNotFoundError,
    CodebookMismatchError,
    compaction.CopyMismatchError,
    layers.ScanNotConfirmedError,
    schemas.MissingColumnError,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return the exit code: 0, or 1 if its input is missing, invalid or over the scan budget."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = spark or get_session(options.master)
    try:
        tune_shuffle_partitions(spark, _get_max_input_bytes(spark, options))
        options.run(spark, options).show(MAX_DISPLAY_ROWS, truncate=False)
    except USER_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0


def _run_build_layers(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Extract from the warehouse and write Bronze, Silver and Gold."""
    warehouse = _open_warehouse(spark, options)
    extraction = _build_extraction(options)
    mode = layers.RunMode.ESTIMATE if options.estimate else layers.RunMode.FULL
    tune_shuffle_partitions(
        spark, int(warehouse.scan_volume(extraction).first().scan_gb * 1e9)
    )
    store = LayerStore(spark, options.store)
    codebook = _load_custom_codebook(spark, options)
    return layers.run_layers(
        store, warehouse, mode, extraction, codebook, options.confirm
    ).result


def _run_extract(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Extract a catalog table into Bronze only, and report on each source partition."""
    store = LayerStore(spark, options.store)
    return layers.extract_from_catalog(
        store, options.table, _build_extraction(options), options.confirm
    ).orderBy("load_day")


def _run_incremental_load(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    """Incrementally load the warehouse's new load days into Bronze, Silver and Gold."""
    store = LayerStore(spark, options.store)
    report = catch_up.catch_up_layers(
        store, _open_warehouse(spark, options), _load_custom_codebook(spark, options)
    )
    metrics = {"load_days": len(report.load_days)} | {
        f"{name}_added": n for name, n in report.rows_added.items()
    }
    return _metrics_to_df(spark, **metrics)


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Backfill records that arrived in the warehouse after their load day was extracted."""
    backfill_job = partial(
        backfill.backfill_layers, codebook=_load_custom_codebook(spark, options)
    )
    job = backfill.find_gaps if options.check_only else backfill_job
    gaps_df = job(
        LayerStore(spark, options.store),
        _open_warehouse(spark, options),
        since=options.since,
    )
    return gaps_df.orderBy(F.desc("nb_missing"), F.desc("load_day"))


def _run_import(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Import another tool's export as Bronze, writing malformed records separately."""
    result = layers.import_bronze(
        LayerStore(spark, options.store), options.export, options.format
    )
    return _metrics_to_df(
        spark, headers=result.headers, malformed=result.malformed, **asdict(result.size)
    )


def _run_repair(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Validate all copies of Silver and Gold against the raw events, and rebuild the damaged months."""
    job = repair.check_layers if options.check_only else repair.repair_layers
    report_df = job(
        LayerStore(spark, options.store), _load_custom_codebook(spark, options)
    )
    return report_df.orderBy(
        F.desc("damaged" if options.check_only else "repaired"),
        *inventory.PARTITION_KEYS,
    )


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compact the small files left in Silver and Gold by incremental loads and late batches."""
    job = compaction.file_layout if options.check_only else compaction.compact_layers
    report_df = job(LayerStore(spark, options.store), int(options.small_mb * 2**20))
    return report_df.orderBy(
        F.desc("fragmented" if options.check_only else "compacted"),
        *inventory.PARTITION_KEYS,
    )


def _run_quarantine(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Quarantine the Bronze records rejected by cleaning, and count dropped rows by reason."""
    store = LayerStore(spark, options.store)
    quarantine_df = layers.build_quarantine(store, store.read(BRONZE))
    return (
        quarantine_df.groupBy("reasons")
        .agg(F.sum("dropped_rows").alias("dropped_rows"))
        .orderBy("reasons")
    )


def _run_rebuild(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild Silver and Gold from Bronze, optionally importing an export as Bronze first."""
    store = LayerStore(spark, options.store)
    if options.export:
        layers.import_bronze(store, options.export, options.format)
    if options.forget_merged:
        RawEventStore(store).forget_batches()
    return layers.run_layers(
        store,
        mode=layers.RunMode.RESTART,
        codebook=_load_custom_codebook(spark, options),
    ).result


def _run_merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge a late-arriving batch into Silver and Gold, and refresh the monthly summary."""
    store = LayerStore(spark, options.store)
    batch_df = files.read_parquet_with_schema(spark, options.batch, schemas.BRONZE)
    return late_events.merge_and_summarize(
        store, batch_df, _load_custom_codebook(spark, options)
    ).orderBy("period")


def _run_list_batches(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the active merged batches by batch number."""
    active_batches = RawEventStore(LayerStore(spark, options.store)).kept_batches()
    return spark.createDataFrame(
        [(batch[BATCH_COLUMN], batch["rows"]) for batch in active_batches],
        "number int, nb_rows bigint",
    )


def _run_rollback_batch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Roll back one merged batch from Silver and Gold."""
    store = LayerStore(spark, options.store)
    return withdrawal.withdraw_batch(
        store, options.number, _load_custom_codebook(spark, options)
    ).orderBy("period")


def _run_relabel(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Relabel the months of Gold affected by dictionary changes."""
    store = LayerStore(spark, options.store)
    codebook = _load_codebook_or_default(spark, options)
    if options.check_only:
        return rewording.compute_label_changes(store.read(GOLD), codebook).orderBy(
            *rewording.CHANGE_KEYS
        )
    return rewording.reword_gold(store, codebook).orderBy(*rewording.CHANGE_KEYS)


def _run_publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the tables of a dashboard page, or the CSV export, for the selected events."""
    codebook = _load_codebook_or_default(spark, options)
    publish_page = {
        "signals": pages.signals_page,
        "influence": partial(
            pages.influence_page, codebook=codebook, home=options.home
        ),
        "media-geo": pages.media_geo_page,
        "alerts": pages.alert_page,
        "csv": pages.export_events_csv,
    }[options.page]
    events_df = enrichment.serving_view(
        _load_gold(spark, options), codebook, options.year
    )
    return publish_page(events_df, options.output, _build_selection(options))


def _run_build_cube(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the cube of totals by day, pillar and sentiment used to compute the dashboard metrics."""
    events_df = enrichment.serving_view(
        _load_gold(spark, options),
        _load_codebook_or_default(spark, options),
        options.year,
    )
    return cube.publish_cube(events_df, options.output)


def _run_cube_metrics(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the dashboard's time, zone and media metrics for a selection, reading only the cube."""
    return publish(
        cube.query_cube_metrics(spark, options.cube, _build_selection(options)),
        options.output,
    )["headline_kpis"]


def _run_backtest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Backtest the early warning as of each past day, write the results and report its reliability."""
    events_df = enrichment.event_day_view(
        _load_gold(spark, options), _load_codebook_or_default(spark, options)
    )
    backtest_df = files.store_table(
        backtest.backtest_early_warning(events_df), f"{options.output}/backtest"
    )
    return backtest.warning_reliability(backtest_df)


def _run_explore(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the exploratory analysis tables."""
    return exploration.exploration_report(
        _load_gold(spark, options),
        options.output,
        _load_codebook_or_default(spark, options),
    )


def _run_matrices(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the two heat-map matrices as wide tables."""
    events_df = enrichment.event_day_view(
        _load_gold(spark, options), _load_codebook_or_default(spark, options)
    )
    return matrices.publish_wide_matrices(events_df, options.output)


def _run_train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fit, evaluate and save the sentiment classifier and the event clustering model."""
    train = partial(training.run_training, fits_at_once=options.fits_at_once)
    return train(spark, options.input, options.output, options.clusters, options.format)


def _run_score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Predict the sentiment and cluster of every Gold event using the saved models."""
    scores_df = training.ModelStore(spark, options.models).score(
        _load_gold(spark, options)
    )
    return files.store_table(scores_df, f"{options.output}/scores")


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job that updates a table as raw event files arrive in a directory."""
    codebook = _load_codebook_or_default(spark, options)
    classifier_path = training.ModelStore(
        spark, options.models or options.output
    ).classifier_path
    job = {
        "gold": partial(jobs.GoldEvents, codebook=codebook),
        "weekly-alerts": partial(jobs.WeeklyAlerts, year=options.year),
        "country-volume": jobs.CountryDailyVolume,
        "quality": jobs.FeedQuality,
        "scores": partial(
            jobs.ScoredEvents, classifier_path=classifier_path, codebook=codebook
        ),
    }[options.job](spark, options.output)
    job.start(
        read_feed(spark, options.feed, job.feed_schema), options.every
    ).awaitTermination()
    return job.read()


def _get_max_input_bytes(spark: SparkSession, options: argparse.Namespace) -> int:
    """Return the size in bytes of the largest input referenced by the options."""
    option_values = vars(options)
    paths = [
        *option_values.get("gold", ()),
        *(
            option_values[name]
            for name in ("export", "batch", "input")
            if option_values.get(name)
        ),
    ]
    if "store" in option_values:
        paths.append(LayerStore(spark, options.store).parquet_path(BRONZE))
    return max((files.get_data_size_bytes(spark, path) for path in paths), default=0)


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return (
        Warehouse.named(spark, options.table)
        if options.table
        else Warehouse.at(spark, options.warehouse)
    )


def _build_extraction(options: argparse.Namespace) -> ExtractionSpec:
    return ExtractionSpec(
        options.country, options.start, options.end, options.budget_gb
    )


def _build_selection(options: argparse.Namespace) -> Selection:
    return Selection(
        options.first_day, options.last_day, options.pillars, options.sentiments
    )


def _metrics_to_df(spark: SparkSession, **metrics: float) -> DataFrame:
    return spark.range(1).select(
        *(F.lit(value).alias(name) for name, value in metrics.items())
    )


def _load_gold(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return read_gold(spark, options.gold, options.accept_unmarked)


def _load_codebook_or_default(
    spark: SparkSession, options: argparse.Namespace
) -> Codebook:
    return _load_custom_codebook(spark, options) or DEFAULT_CODEBOOK


def _load_custom_codebook(
    spark: SparkSession, options: argparse.Namespace
) -> Codebook | None:
    """Load the codebook from ``--dictionaries``. Return None if unset, so jobs fall back to the store's codebook."""
    return StoredCodebook(spark, options.dictionaries) if options.dictionaries else None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pressgauge", description="Analytics for coded news events on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--dictionaries",
        help="folder of dictionary tables, in place of the built-in or kept ones",
    )
    subcommands = parser.add_subparsers(required=True, metavar="job")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subcommands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    layers_cmd = add_command("layers", _run_build_layers)
    restart_cmd = add_command("restart", _run_rebuild)
    merge_cmd = add_command("merge", _run_merge)
    extract_cmd = add_command("extract", _run_extract)
    catch_up_cmd = add_command("catch-up", _run_incremental_load)
    quarantine_cmd = add_command("quarantine", _run_quarantine)
    import_cmd = add_command("import", _run_import)
    repair_cmd = add_command("repair", _run_repair)
    backfill_cmd = add_command("backfill", _run_backfill)
    reword_cmd = add_command("reword", _run_relabel)
    compact_cmd = add_command("compact", _run_compact)
    batches_cmd = add_command("batches", _run_list_batches)
    withdraw_cmd = add_command("withdraw", _run_rollback_batch)
    publish_cmd = add_command("publish", _run_publish)
    explore_cmd = add_command("explore", _run_explore)
    matrices_cmd = add_command("matrices", _run_matrices)
    cube_cmd = add_command("cube", _run_build_cube)
    figures_cmd = add_command("figures", _run_cube_metrics)
    backtest_cmd = add_command("backtest", _run_backtest)
    train_cmd = add_command("train", _run_train)
    score_cmd = add_command("score", _run_score)
    stream_cmd = add_command("stream", _run_stream)

    maintenance_cmds = (repair_cmd, backfill_cmd, reword_cmd, compact_cmd)
    for subparser in (
        layers_cmd,
        extract_cmd,
        catch_up_cmd,
        restart_cmd,
        merge_cmd,
        quarantine_cmd,
        import_cmd,
        batches_cmd,
        withdraw_cmd,
        *maintenance_cmds,
    ):
        subparser.add_argument(
            "--store", required=True, help="root folder of the layers"
        )
    for subparser in (
        publish_cmd,
        explore_cmd,
        matrices_cmd,
        cube_cmd,
        backtest_cmd,
        score_cmd,
    ):
        subparser.add_argument(
            "--gold",
            required=True,
            action="append",
            help="path of Gold; repeat for fallbacks",
        )
        subparser.add_argument(
            "--accept-unmarked",
            action="store_true",
            help="trust Gold without a _SUCCESS file",
        )
    for subparser in (
        publish_cmd,
        explore_cmd,
        matrices_cmd,
        cube_cmd,
        figures_cmd,
        backtest_cmd,
        train_cmd,
        score_cmd,
        stream_cmd,
    ):
        subparser.add_argument(
            "--output", required=True, help="folder under which the results are written"
        )
    for subparser in (publish_cmd, cube_cmd, stream_cmd):
        subparser.add_argument(
            "--year",
            type=int,
            default=enrichment.SERVING_YEAR,
            help="year of the events",
        )

    defaults = ExtractionSpec()
    for subparser in (layers_cmd, catch_up_cmd, backfill_cmd):
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--warehouse", help="path of the warehouse table")
        source_group.add_argument(
            "--table", help="name of the warehouse table in the catalog"
        )
    extract_cmd.add_argument(
        "--table", required=True, help="name of the warehouse table in the catalog"
    )
    for subparser in (layers_cmd, extract_cmd):
        subparser.add_argument(
            "--country", default=defaults.country, help="two-letter code of the place"
        )
        subparser.add_argument(
            "--start",
            type=date.fromisoformat,
            default=defaults.start,
            help="first load day",
        )
        subparser.add_argument(
            "--end",
            type=date.fromisoformat,
            default=defaults.end,
            help="first load day left out",
        )
        subparser.add_argument(
            "--budget-gb",
            type=float,
            default=defaults.budget_gb,
            help="largest unconfirmed scan",
        )
        subparser.add_argument(
            "--confirm", action="store_true", help="go ahead even above the budget"
        )
    layers_cmd.add_argument(
        "--estimate", action="store_true", help="only estimate the scan"
    )

    for subparser in (restart_cmd, import_cmd):
        subparser.add_argument(
            "--export",
            required=subparser is import_cmd,
            help="raw events that another tool extracted",
        )
        subparser.add_argument(
            "--format",
            choices=exports.FORMATS,
            default="parquet",
            help="format of the export",
        )
    restart_cmd.add_argument(
        "--forget-merged",
        action="store_true",
        help="leave out the late batches merged so far",
    )

    merge_cmd.add_argument(
        "--batch", required=True, help="Parquet table of the late raw events"
    )
    withdraw_cmd.add_argument(
        "--number",
        required=True,
        type=int,
        help="number of the batch, as 'batches' lists it",
    )
    backfill_cmd.add_argument(
        "--since",
        type=date.fromisoformat,
        help="first load day to look at; by default all",
    )
    small_mb = compaction.SMALL_FILE_BYTES / 2**20
    compact_cmd.add_argument(
        "--small-mb",
        type=float,
        default=small_mb,
        help="mean file size below which to compact",
    )
    for subparser in maintenance_cmds:
        subparser.add_argument(
            "--check-only",
            action="store_true",
            help="report the findings and change nothing",
        )

    publish_cmd.add_argument(
        "page", choices=["signals", "influence", "media-geo", "alerts", "csv"]
    )
    publish_cmd.add_argument(
        "--home",
        default=HOME_COUNTRY,
        help="three-letter code of the country that is not foreign",
    )
    figures_cmd.add_argument(
        "--cube", required=True, help="output folder of the cube job"
    )
    for subparser in (publish_cmd, figures_cmd):
        subparser.add_argument(
            "--first-day", type=date.fromisoformat, help="first day of recording"
        )
        subparser.add_argument(
            "--last-day",
            type=date.fromisoformat,
            help="last day of recording, included",
        )
        subparser.add_argument(
            "--pillar",
            dest="pillars",
            action="append",
            help="a pillar to keep; repeatable",
        )
        subparser.add_argument(
            "--sentiment",
            dest="sentiments",
            action="append",
            help="a sentiment to keep; likewise",
        )

    train_cmd.add_argument("--input", required=True, help="path of the labelled events")
    train_cmd.add_argument(
        "--format",
        choices=training_files.FORMATS,
        default="csv",
        help="format of the input",
    )
    train_cmd.add_argument(
        "--clusters", type=int, default=DEFAULT_CLUSTERS, help="number of clusters"
    )
    train_cmd.add_argument(
        "--fits-at-once",
        type=int,
        help="most models fitted together; by default as memory allows",
    )

    score_cmd.add_argument(
        "--models", required=True, help="output folder of the training job"
    )

    stream_cmd.add_argument(
        "job", choices=["gold", "weekly-alerts", "country-volume", "quality", "scores"]
    )
    stream_cmd.add_argument("--feed", required=True, help="folder of Parquet files")
    stream_cmd.add_argument(
        "--every", help="keep running at this interval, such as '15 minutes'"
    )
    stream_cmd.add_argument(
        "--models", help="output folder of the training job, for 'scores'"
    )
    return parser
