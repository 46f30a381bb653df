"""Holiday-home recommendations from clickstream data, on Spark."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from hearthwalk.config import DateRange, RunConfig
from hearthwalk.delivery.senders import FolderSender, HttpSender, Sender
from hearthwalk.jobs import ingest, readiness, stores, training
from hearthwalk.jobs.deliver import deliver_archived_day
from hearthwalk.jobs.erasure import ClientStore, erase_accounts
from hearthwalk.jobs.inputs import load_catalog_snapshot, build_training_table
from hearthwalk.jobs.model_registry import ModelRegistry
from hearthwalk.jobs.nightly import STAGES, NightlyRun
from hearthwalk.jobs.propensity import run_propensity
from hearthwalk.jobs.recommend import run_balanced, run_recommend
from hearthwalk.models.evaluation import count_by_features
from hearthwalk.models.trees import NEUTRAL_BASE_SCORE
from hearthwalk.operators.balancing import MAX_LISTS_PER_ITEM
from hearthwalk.operators.volumes import VolumeLimits
from hearthwalk.plans import named_queries
from hearthwalk.session import STREAMING_SETTINGS, get_or_create_session
from hearthwalk.sources import csv_files, files
from hearthwalk.sources.daily import day_partition_path
from hearthwalk.sources.scratch import stage
from hearthwalk.sources.tables import Tables
from hearthwalk.streaming.base import StreamJob, read_session_stream
from hearthwalk.streaming.clicks import ClickLog, CountryInterest, TrendingItems
from hearthwalk.streaming.features import CurrentPredictions, CurrentSearches
from hearthwalk.streaming.journeys import ClicksBeforeBooking, PlanningSpells
from hearthwalk.streaming.refresh import ListRefresh

log = logging.getLogger(__name__)


@dataclasses.dataclass(frozen=True)
class Invocation:
    """One command's arguments, and the inputs that they name."""

    args: argparse.Namespace
    tables: Tables

    @property
    def config(self) -> RunConfig:
        names = [field.name for field in dataclasses.fields(RunConfig)]
        return RunConfig(**{name: getattr(self.args, name) for name in names})

    @property
    def days(self) -> DateRange:
        return DateRange(self.args.first_day, self.args.last_day)

    @property
    def catalog(self) -> DataFrame:
        return stage(load_catalog_snapshot(self.tables, self.config.yesterday))

    @property
    def audience(self) -> DataFrame:
        if path := self.args.audience_csv:
            return csv_files.read_audience(
                self.tables.spark, path, self.args.multi_line_csv
            )
        return self.tables.audience()

    @property
    def predictions(self) -> DataFrame:
        if path := self.args.predictions_csv:
            return csv_files.read_predictions(
                self.tables.spark, path, self.args.multi_line_csv
            )
        return self.tables.propensity_feed()

    @property
    def model(self) -> DataFrame:
        if folder := self.args.models:
            return ModelRegistry(self.tables.spark, folder).serving_model()
        return self.tables.model_nodes()

    @property
    def limits(self) -> VolumeLimits:
        return VolumeLimits(self.args.low_volume, self.args.high_volume)

    @property
    def page_store(self) -> stores.PageStore | None:
        return (
            stores.page_store(self.tables, self.args.stores)
            if self.args.stores
            else None
        )

    @property
    def sender(self) -> Sender:
        target = self.args.send_to
        headers_file = self.args.headers_file
        if not target.startswith(("http://", "https://")):
            return FolderSender(files.qualify_path(self.tables.spark, target))
        return HttpSender(
            target, json.loads(headers_file.read_text()) if headers_file else None
        )

    def follow_inbox(self, job: StreamJob) -> None:
        sessions = read_session_stream(
            self.tables.spark, self.args.inbox, self.args.files_per_batch
        )
        job.start(
            sessions, self.args.interval, self.args.state_partitions
        ).awaitTermination()


def nightly(run: Invocation) -> None:
    """Score, recommend, archive and deliver; carries on where an earlier attempt stopped."""
    inputs = (
        run.tables,
        run.model,
        run.audience,
        run.config,
        run.args.output,
        run.sender,
    )
    limits = run.limits if run.args.check_inputs else None
    NightlyRun(*inputs, run.page_store, limits).run(run.args.stop_after)


def check_inputs(run: Invocation) -> None:
    """Report whether some days' sessions and catalogs have arrived in their usual volume."""
    checked = readiness.check_inputs(run.tables, run.days, run.args.output, run.limits)
    for unusual in sorted(checked.filter("status != 'ok'").collect()):
        log.warning("unusual volume: %s", unusual.asDict())


def score(run: Invocation) -> None:
    """Write the prediction file."""
    run_propensity(run.tables, run.model, run.config, run.args.output, run.page_store)


def recommend(run: Invocation) -> None:
    """Make and archive the lists."""
    run_recommend(
        run.tables, run.predictions, run.audience, run.config, run.args.output
    )


def balance(run: Invocation) -> None:
    """Make and archive lists on which no home appears more often than it has places."""
    inputs = (run.tables, run.predictions, run.audience, run.config)
    run_balanced(*inputs, run.args.output, run.args.places_per_home)


def deliver(run: Invocation) -> None:
    """Send archived days as the nightly run would, skipping the batches that either has sent."""
    last = run.args.day or run.config.yesterday
    archive = f"{run.args.output}/archive"
    for day in DateRange(run.args.first_day or last, last).days():
        if files.exists(
            run.tables.spark, day_partition_path(archive, "list_date", day)
        ):
            deliver_archived_day(
                run.args.output, day, run.audience, run.config, run.sender
            )
        else:
            log.warning("%s has no lists for %s", archive, day)


def train(run: Invocation) -> None:
    """Learn a booking model and test it on held-out clients."""
    training.run_training(run.tables, run.config, run.args.output)


def import_model(run: Invocation) -> None:
    """Check a booking model that was trained elsewhere, and store it for scoring."""
    args = run.args
    training.import_model(
        run.tables.spark, args.model_json, args.output, args.base_score
    )


def offer_model(run: Invocation) -> None:
    """Store a model as a new version, and let it serve if its loss is below the serving one's."""
    tallies = stage(count_by_features(build_training_table(run.tables, run.config)))
    registry = ModelRegistry(run.tables.spark, run.args.output)
    registry.offer(run.args.model_json, tallies, run.args.base_score)


def roll_back_model(run: Invocation) -> None:
    """Let the version serve again that did so before the present one."""
    ModelRegistry(run.tables.spark, run.args.output).roll_back()


def features_as_of(run: Invocation) -> None:
    """Store the features as they were known on past dates, with the bookings that followed."""
    args = run.args
    training.write_features_as_of(
        run.tables, args.dates, args.history_days, args.outcome_days, args.output
    )


def land(run: Invocation) -> None:
    """Check some days of the session export and land them as a table partitioned by day."""
    counts = ingest.ingest_session_export(run.tables, run.args.output, run.days)
    counts.orderBy("session_date").show(len(run.days.days()))


def backfill(run: Invocation) -> None:
    """Extract the clicks of some days, each against its own catalog."""
    ingest.backfill(run.tables, run.days, run.args.output)


def import_files(run: Invocation) -> None:
    """Parse the dropped-off audience and prediction files into tables."""
    ingest.import_audience(run.tables.inbox_lines(), run.args.output)
    ingest.import_predictions(run.tables.inbox_lines(), run.args.output)


def import_events(run: Invocation) -> None:
    """Build the session table from a flat event log, for a site without a session export."""
    ingest.import_events(run.tables.events(), run.args.output)


def migrate_archive(run: Invocation) -> None:
    """Convert the old list archive to dated CSV with JSON arrays."""
    ingest.migrate_archive(run.tables.pushed_lists(), run.args.output)


def update_stores(run: Invocation) -> None:
    """Merge some days of sessions into the stores of pages, views, affinity and reach."""
    stores.add_days(
        run.tables, run.days, run.config, run.args.output, run.args.expire_views
    )


def erase(run: Invocation) -> None:
    """Erase the browsers of some accounts from the client store, which the first call fills."""
    spark = run.tables.spark
    accounts = (
        spark.read.text(run.args.accounts).toDF("account").filter("account != ''")
    )
    store = ClientStore(spark, run.args.output)
    store.load(run.tables)
    report = erase_accounts(accounts, store)
    report.groupBy("table_name").sum("rows_before", "rows_erased", "rows_kept").show()
    if folders := store.folders_to_purge():
        raise SystemExit(
            "\n".join(["delete these folders to complete the erasure:", *folders])
        )


def stream(run: Invocation) -> None:
    """Keep a table current as session files arrive."""
    job_type, job_inputs = STREAM_JOBS[run.args.job]
    run.follow_inbox(job_type(run.tables.spark, run.args.output, *job_inputs(run)))


def refresh_lists(run: Invocation) -> None:
    """Send fresh lists to audience members as their clicks arrive."""
    inputs = (run.catalog, run.predictions, run.audience, run.config, run.sender)
    run.follow_inbox(ListRefresh(run.tables.spark, run.args.output, *inputs))


def query(run: Invocation) -> None:
    """Write the result of a named query to a new Parquet folder."""
    if run.args.table:
        raise SystemExit("named queries read all their tables from --data")
    named = named_queries()[run.args.name]
    settings = [run.config] if "config" in inspect.signature(named).parameters else []
    named(run.tables.spark, run.args.data, *settings).write.parquet(run.args.output)


STREAM_JOBS = {
    "clicks": (ClickLog, lambda run: [run.catalog]),
    "country-interest": (CountryInterest, lambda run: [run.catalog, run.config]),
    "trending-items": (TrendingItems, lambda run: [run.catalog]),
    "searches": (CurrentSearches, lambda run: []),
    "predictions": (CurrentPredictions, lambda run: [run.model]),
    "clicks-before-booking": (ClicksBeforeBooking, lambda run: []),
    "planning-spells": (PlanningSpells, lambda run: []),
}


def build_parser() -> argparse.ArgumentParser:
    """A sub-command per job, each with only the groups of options that it uses."""
    (
        common,
        settings,
        days,
        audience,
        predictions,
        site,
        inbox,
        history,
        models,
        dump,
        volumes,
    ) = (argparse.ArgumentParser(add_help=False) for _ in range(11))
    common.add_argument("--data", required=True, help="folder of the input tables")
    common.add_argument("--output", required=True, help="folder to write to")
    common.add_argument(
        "--table",
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="a table kept elsewhere",
    )
    settings.add_argument("--run-date", required=True, type=date.fromisoformat)
    for field in dataclasses.fields(RunConfig)[1:]:
        is_switch = isinstance(field.default, bool)
        kind = (
            {"action": argparse.BooleanOptionalAction}
            if is_switch
            else {"type": type(field.default)}
        )
        flag = f"--{field.name.replace('_', '-')}"
        settings.add_argument(
            flag, default=field.default, help="default: %(default)s", **kind
        )
    days.add_argument("--first-day", required=True, type=date.fromisoformat)
    days.add_argument("--last-day", required=True, type=date.fromisoformat)
    audience.add_argument(
        "--audience-csv", help="read the audience from CSV, not from its table"
    )
    audience.add_argument(
        "--multi-line-csv",
        action=argparse.BooleanOptionalAction,
        help="allow line breaks in quoted CSV fields, at the price of one task per file",
    )
    predictions.add_argument(
        "--predictions-csv", help="read predictions from CSV, not from the feed"
    )
    site.add_argument(
        "--send-to", required=True, help="URL to post to, or folder to store in"
    )
    site.add_argument(
        "--headers-file", type=Path, help="JSON file of HTTP headers to send"
    )
    inbox.add_argument(
        "--inbox", required=True, help="folder in which session files arrive"
    )
    inbox.add_argument(
        "--interval", help="such as '5 minutes'; by default, drain and stop"
    )
    inbox.add_argument(
        "--files-per-batch", type=int, help="by default, all that have arrived"
    )
    inbox.add_argument("--state-partitions", type=int, help="fixed by the first start")
    history.add_argument(
        "--stores", help="folder of stores, which spare scanning a day twice"
    )
    models.add_argument(
        "--models", help="folder of offered models; use the one that serves"
    )
    dump.add_argument("--model-json", required=True, help="JSON array of trees")
    dump.add_argument(
        "--base-score",
        type=float,
        default=NEUTRAL_BASE_SCORE,
        help="where boosting started",
    )
    for flag, factor in (
        ("--low-volume", VolumeLimits.low),
        ("--high-volume", VolumeLimits.high),
    ):
        volumes.add_argument(
            flag, type=float, default=factor, help="default: %(default)s x usual"
        )

    parser = argparse.ArgumentParser(prog="hearthwalk", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        text = command.__doc__
        added = commands.add_parser(
            name, parents=[common, *options], help=text, description=text
        )
        added.set_defaults(command=command)
        return added

    night = add(nightly, settings, audience, site, history, models, volumes)
    night.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    night.add_argument(
        "--check-inputs", action="store_true", help="stop if inputs are lacking"
    )
    add(check_inputs, days, volumes)
    add(score, settings, history, models)
    add(recommend, settings, audience, predictions)
    share = add(balance, settings, audience, predictions)
    share.add_argument("--places-per-home", type=int, default=MAX_LISTS_PER_ITEM)
    send = add(deliver, settings, audience, site)
    send.add_argument(
        "--day", "--last-day", type=date.fromisoformat, help="by default, yesterday"
    )
    send.add_argument(
        "--first-day", type=date.fromisoformat, help="send a backlog from this day"
    )
    add(train, settings)
    add(import_model, dump)
    add(offer_model, settings, dump)
    add(roll_back_model)
    past = add(features_as_of)
    past.add_argument("dates", nargs="+", type=date.fromisoformat)
    past.add_argument(
        "--history-days", type=int, default=60, help="default: %(default)s"
    )
    past.add_argument(
        "--outcome-days", type=int, default=7, help="default: %(default)s"
    )
    add(land, days)
    add(backfill, days)
    add(import_files)
    add(import_events)
    add(migrate_archive)
    add(update_stores, settings, days).add_argument(
        "--expire-views", action="store_true"
    )
    add(erase).add_argument(
        "--accounts", required=True, help="text file with one account per line"
    )
    add(stream, settings, inbox, models).add_argument("job", choices=STREAM_JOBS)
    add(refresh_lists, settings, inbox, audience, predictions, site)
    add(query, settings).add_argument(
        "name", choices=sorted(named_queries()), metavar="NAME"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hearthwalk").setLevel(logging.INFO)
    spark = get_or_create_session(
        settings=STREAMING_SETTINGS if "inbox" in args else None
    )
    locations = dict(entry.split("=", 1) for entry in args.table)
    args.command(Invocation(args, Tables(spark, args.data, locations)))
