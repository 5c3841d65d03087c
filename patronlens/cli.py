"""Command-line interface. Run ``python -m patronlens <job> --help`` for a description of each job.

Each job's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import inspect
import logging
import re
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from patronlens.errors import ConfigurationError, PatronLensError
from patronlens.plans import (
    campaigns,
    history,
    loading,
    modelling,
    refresh,
    scoring,
    segmentation,
    snapshots,
    updates,
    valuation,
)
from patronlens.queries.catalog import all_queries
from patronlens.session import build_session
from patronlens.sources.csv import SingleLineCsv
from patronlens.sources.store import Store
from patronlens.streaming import alerts, changes, ingest, orders


def analyse(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a built-in analysis on a data directory and export the result under the analysis name."""
    queries = all_queries()
    if name not in queries:
        raise ConfigurationError(
            f"there is no analysis {name!r}; choose from {', '.join(sorted(queries))}"
        )
    with Store(spark, output).publish() as release:
        release.export(name, queries[name](spark, data_dir))


def show(spark: SparkSession, output: str, *, superseded: bool = False) -> None:
    """List the current directories of an output location, and optionally the superseded ones that can be deleted."""
    for folder in Store(spark, output).superseded() if superseded else ():
        print("(superseded)", folder, sep="\t")


JOBS: dict[str, Callable] = {
    "validate": snapshots.validation_job,
    "consolidate": snapshots.consolidation_job,
    "export-table": snapshots.export_table_job,
    "roll-up": snapshots.rollup_job,
    "check-delivery": loading.check_job,
    "profile-delivery": loading.profile_job,
    "load": loading.load_job,
    "refresh": refresh.refresh_job,
    "segment": segmentation.segmentation_job,
    "segment-summary": segmentation.segment_summary_job,
    "save-edges": segmentation.score_edges_job,
    "campaign-export": segmentation.campaign_export_job,
    "campaign-audiences": campaigns.campaign_audiences_job,
    "contact-lists": campaigns.contact_lists_job,
    "control-split": campaigns.control_split_job,
    "campaign-lift": campaigns.lift_job,
    "value": valuation.valuation_job,
    "revalue": valuation.revaluation_job,
    "value-orders": valuation.order_valuation_job,
    "action-lists": valuation.action_lists_job,
    "fit": modelling.fit_job,
    "fit-channels": modelling.channel_models_job,
    "fit-orders": modelling.order_forecast_job,
    "fit-clusters": modelling.clustering_job,
    "fit-propensity": modelling.propensity_job,
    "learn": modelling.learning_job,
    "score-delivery": scoring.delivery_scoring_job,
    "score-edges": scoring.edge_scoring_job,
    "score-clusters": scoring.cluster_scoring_job,
    "score-propensity": scoring.propensity_scoring_job,
    "forecast": scoring.forecast_job,
    "forecast-orders": scoring.order_reforecast_job,
    "revalue-orders": scoring.order_revaluation_job,
    "merge-orders": updates.merge_orders_job,
    "apply-changes": updates.apply_changes_job,
    "audience-delta": updates.audience_delta_job,
    "backfill": history.backfill_job,
    "history": history.history_job,
    "stream-ingest": ingest.start_ingest,
    "stream-segments": orders.start_segments,
    "stream-channels": orders.start_channel_daily,
    "stream-upserts": changes.start_upserts,
    "stream-scoring": changes.start_scoring,
    "stream-winback": alerts.start_winback_alerts,
    "stream-lapses": alerts.start_lapse_alerts,
    "analyse": analyse,
    "show": show,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="patronlens", description="Customer segmentation and lifetime value."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default the one that Spark is configured with",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = re.sub(r"(:\w+:)?`+", "'", inspect.getdoc(job))
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter_option(subparser, parameter)
        if "snapshot" in inspect.signature(job).parameters:
            help_text = "the snapshot is CSV without line breaks in its fields, so that many tasks can share a file"
            subparser.add_argument(
                "--single-line-csv", action="store_true", help=help_text
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, then print the name and directories of every current table at its output location."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("patronlens").setLevel(logging.INFO)
    spark = build_session(
        options.pop("master"),
        dict(setting.split("=", 1) for setting in options.pop("conf")),
    )
    if options.pop("single_line_csv", False):
        options["snapshot"] = SingleLineCsv(options["snapshot"])
    try:
        result = JOBS[options.pop("job")](spark, **options)
    except PatronLensError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    store = Store(spark, options["output"])
    for name in sorted(store.tables):
        print(name, *store.folders(name), sep="\t")
    return 0


def _add_parameter_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add the CLI option for a job parameter. Python-only parameters, such as custom audiences, keep their defaults."""
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default is parameter.empty:
        subparser.add_argument(flag, required=True)
    elif isinstance(default, bool):
        subparser.add_argument(
            flag,
            action=argparse.BooleanOptionalAction,
            default=default,
            help=f"default: {default}",
        )
    elif isinstance(default, int | float):
        subparser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )
    elif parameter.annotation == Sequence[date]:
        subparser.add_argument(
            flag,
            type=date.fromisoformat,
            nargs="+",
            default=default,
            metavar="YYYY-MM-DD",
        )
    elif parameter.annotation == str | None:
        subparser.add_argument(flag)
