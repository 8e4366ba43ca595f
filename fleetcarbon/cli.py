"""The command line: one command per stage or upkeep job, and `query` for all named queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetcarbon.catalog import get_named_queries
from fleetcarbon.dataset import EMISSION_FACTORS_TABLE, TripData, read_stage
from fleetcarbon.fleets import FLEETS
from fleetcarbon.operators.cleaning import STANDARD_RULES, CleaningRules, rule_settings
from fleetcarbon.plans import (
    analysis,
    backfill,
    clean,
    end_to_end,
    factors,
    load,
    merge,
    reissues,
    repair,
    transform,
)
from fleetcarbon.quality.checks import ACCEPTED_WEEKS, DataTestError
from fleetcarbon.session import (
    SHUFFLE_PARTITIONS,
    build_session,
    partitions_for,
    temporary_settings,
)
from fleetcarbon.sources.deliveries import Landing
from fleetcarbon.sources.warehouse import Warehouse
from fleetcarbon.streaming import jobs
from fleetcarbon.streaming.daily_close import DailyClose
from fleetcarbon.streaming.feed import Feed
from fleetcarbon.streaming.trips import Sink, follow_trips

log = logging.getLogger(__name__)

LIMIT_DESCRIPTIONS = {
    "first_year": "first pickup year",
    "last_year": "last pickup year",
    "max_miles": "longest distance",
    "max_seconds": "longest duration",
}


@dataclass(frozen=True)
class Invocation:
    """A command's arguments, and the objects that they describe."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def limits(self) -> dict[str, float]:
        """The cleaning limits that were given on the command line."""
        return {
            name: limit
            for name in vars(STANDARD_RULES)
            if (limit := getattr(self.args, name, None)) is not None
        }

    @property
    def rules(self) -> CleaningRules:
        return replace(STANDARD_RULES, **self.limits)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    @property
    def landing(self) -> Landing:
        return Landing(self.spark, self.args.landing)

    @property
    def data(self) -> TripData:
        return TripData(self.spark, self.args.warehouse, self.rules)

    @property
    def feed(self) -> Feed:
        return replace(
            Feed.of_landing(self.landing), rules=self.rules, interval=self.args.every
        )

    def shuffle_settings(self) -> dict[str, str]:
        """A partition count that fits the raw trips, unless the user chose one. Spark merges small partitions."""
        if self.spark.conf.get(SHUFFLE_PARTITIONS, None):
            return {}
        size = sum(
            self.warehouse.size(fleet.table(stage))
            for fleet in FLEETS
            for stage in ("trips", "archive")
        )
        if self.args.landing:
            size = max(
                size,
                sum(
                    self.landing.files.size_of(self.landing.pattern(fleet))
                    for fleet in FLEETS
                ),
            )
        return {SHUFFLE_PARTITIONS: str(partitions_for(self.spark, size))}


def _run(call: Invocation) -> DataFrame:
    """Load, clean, transform and report as one job, redoing only the months that changed."""
    return end_to_end.run(
        call.landing, call.warehouse, call.rules, call.args.allow_gaps
    )


def _refresh(call: Invocation) -> DataFrame:
    """Clean, transform and report from the raw tables as they are, redoing only the months that changed."""
    return end_to_end.refresh(call.warehouse, call.rules)


def _update(call: Invocation) -> DataFrame:
    """Apply whatever is new among files, reissues and revisions, and record the monthly totals."""
    args, read = call.args, call.spark.read.parquet
    issues = {
        fleet: read(path)
        for fleet in FLEETS
        if (path := getattr(args, f"{fleet.name}_reissues"))
    }
    revisions = read(args.revisions) if args.revisions else None
    return end_to_end.keep_current(
        call.landing, call.warehouse, issues, revisions, call.rules
    )


def _backfill(call: Invocation) -> DataFrame:
    """Add or rebuild a range of years, each with its own report, and leave the other years alone."""
    return backfill.backfill(call.warehouse, call.warehouse, call.rules)


def _audit(call: Invocation) -> DataFrame:
    """Count invalid, repeated, stale and missing trips in the stored clean tables, and change nothing."""
    return repair.audit_clean_tables(call.warehouse, call.data.raw_tables, call.rules)


def _repair(call: Invocation) -> DataFrame:
    """Rewrite the months of the clean tables in which the audit finds something."""
    return repair.repair(call.warehouse, call.data.raw_tables, call.rules)


def _load(call: Invocation) -> DataFrame:
    """Replace the raw tables and the lookup by the delivered files."""
    return load.load(
        call.landing, call.warehouse, call.rules.years, call.args.allow_gaps
    )


def _append(call: Invocation) -> DataFrame:
    """Add the delivered files that the raw tables don't hold yet, and the lookup if there is none."""
    if not call.warehouse.has(EMISSION_FACTORS_TABLE):
        call.warehouse.write(EMISSION_FACTORS_TABLE, call.landing.read_factors())
    load.load_new_files(call.landing, call.warehouse)
    return load.loaded_files(call.warehouse)


def _totals(call: Invocation) -> DataFrame:
    """Show control totals of the raw tables by fleet and year."""
    return load.control_totals(read_stage(call.warehouse, "trips"))


def _clean(call: Invocation) -> None:
    """Replace the clean tables by the distinct plausible trips, and verify them."""
    store = (
        clean.store_clean_and_rejected if call.args.quarantine else clean.store_clean
    )
    store(call.data, call.warehouse)


def _merge(call: Invocation) -> DataFrame:
    """Merge the raw tables' new files into the clean tables."""
    return merge.merge_new_files(call.data, call.warehouse)


def _transform(call: Invocation) -> None:
    """Replace the transformed tables by the clean trips with CO2, speed and calendar columns."""
    transform.store_transformed(call.warehouse, call.data.factors)


def _models(call: Invocation) -> None:
    """Build the staged and transformed models, and fail if one of their tests does."""
    transform.build_models(
        call.warehouse, call.data.factors, range(call.args.last_week + 1)
    )


def _report(call: Invocation) -> None:
    """Store the report and the monthly series, and print the answers."""
    print(*analysis.analyse(call.warehouse), sep="\n")


def _reissue(call: Invocation) -> DataFrame:
    """Swap corrected monthly files into a fleet's tables."""
    fleet = next(fleet for fleet in FLEETS if fleet.name == call.args.fleet)
    tables = reissues.FleetTables(call.warehouse, fleet, call.data.factors, call.rules)
    tables.apply_reissues(call.spark.read.parquet(call.args.reissues))
    return call.warehouse.read(tables.totals)


def _revise(call: Invocation) -> DataFrame:
    """Upsert a feed of factor revisions into the lookup."""
    return factors.apply_revisions(
        call.warehouse, call.spark.read.parquet(call.args.revisions)
    )


def _restate(call: Invocation) -> DataFrame:
    """Recompute the CO2 of the transformed trips by the present lookup."""
    return factors.restate(call.warehouse, call.data.factors)


SINKS: dict[str, Callable[[Invocation], Sink]] = {
    "monthly": lambda call: jobs.upsert_monthly_totals,
    "extremes": lambda call: jobs.refresh_extremes,
    "boroughs": lambda call: partial(
        jobs.refresh_borough_windows, zones=call.data.zones()
    ),
    "close": lambda call: DailyClose(call.warehouse).book,
}


def _stream(call: Invocation) -> None:
    """Store enriched trips as their files are delivered, and keep the chosen tables current."""
    sinks = [SINKS[name](call) for name in dict.fromkeys(call.args.keep)]
    follow_trips(call.feed, call.data.factors, call.warehouse, sinks).awaitTermination()


def _monitor(call: Invocation) -> DataFrame:
    """Count rule violations per file and meter vendor as files are delivered."""
    jobs.monitor_quality(call.feed, call.warehouse).awaitTermination()
    return call.warehouse.read(jobs.QUALITY)


def _close_year(call: Invocation) -> DataFrame:
    """Close the days that the stream still holds open, for good."""
    books = DailyClose(call.warehouse)
    books.close_year()
    return books.statement()


def _query(call: Invocation) -> DataFrame:
    """Run a named query over the tables of the warehouse."""
    function = get_named_queries()[call.args.name]
    defaults = {
        name: value.default
        for name, value in list(inspect.signature(function).parameters.items())[2:]
    }
    options = {}
    for name, _, text in (option.partition("=") for option in call.args.option):
        if name not in defaults:
            raise ValueError(
                f"{call.args.name} has no option {name}; it has: {', '.join(defaults) or 'none'}"
            )
        options[name] = text if defaults[name] is None else type(defaults[name])(text)
    with temporary_settings(call.spark, rule_settings(**call.limits)):
        return function(call.spark, call.args.warehouse, **options)


def _sql(call: Invocation) -> DataFrame:
    """Run a Spark SQL statement over the tables of the warehouse."""
    call.warehouse.create_views()
    return call.spark.sql(call.args.statement)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetcarbon", description="Carbon accounting for cab fleets."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        action: Callable, *, landing: bool = False, rules: bool = False
    ) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        options.add_argument(
            "--warehouse", required=True, help="folder of the stored tables"
        )
        if landing:
            options.add_argument(
                "--landing", required=True, help="folder of the delivered files"
            )
        if rules:
            for limit, meaning in LIMIT_DESCRIPTIONS.items():
                standard = getattr(STANDARD_RULES, limit)
                flag = f"--{limit.replace('_', '-')}"
                options.add_argument(
                    flag, type=type(standard), help=f"{meaning} (standard: {standard})"
                )
        options.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result there as Parquet; it must be new",
        )
        options.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="rows of the result to print",
        )
        options.add_argument(
            "--log-file", help="append the log to this file instead of standard error"
        )
        options.set_defaults(action=action, landing=None)
        return options

    for action in (_run, _load):
        options = command(action, landing=True, rules=True)
        options.add_argument(
            "--allow-gaps",
            action="store_true",
            help="go on if a monthly file is missing",
        )
    options = command(_update, landing=True, rules=True)
    for fleet in FLEETS:
        options.add_argument(
            f"--{fleet.name}-reissues",
            help="Parquet rows of the fleet's corrected files",
        )
    options.add_argument("--revisions", help="Parquet rows of the factor revisions")
    for action in (_refresh, _backfill, _audit, _repair):
        command(action, rules=True)
    command(_clean, rules=True).add_argument(
        "--quarantine", action="store_true", help="also store the dropped rows"
    )
    command(_transform)
    command(_models).add_argument(
        "--last-week",
        type=int,
        default=ACCEPTED_WEEKS[-1],
        help="highest accepted week",
    )
    command(_report)
    command(_append, landing=True)
    command(_totals)
    command(_merge, rules=True)
    options = command(_reissue, rules=True)
    options.add_argument("fleet", choices=[fleet.name for fleet in FLEETS])
    options.add_argument(
        "reissues",
        help="Parquet rows of the corrected files, with file_month and issued_at",
    )
    command(_revise).add_argument("revisions", help="Parquet rows of the revisions")
    command(_restate)
    streams = [
        command(action, landing=True, rules=True) for action in (_stream, _monitor)
    ]
    streams[0].add_argument(
        "--keep",
        nargs="+",
        choices=SINKS,
        default=[],
        help="tables to derive from the trips",
    )
    for options in streams:
        options.add_argument(
            "--every",
            help="keep running and look for files this often, such as '5 minutes'",
        )
    command(_close_year)
    options = command(_query, rules=True)
    options.add_argument(
        "name", choices=get_named_queries(), metavar="NAME", help="see the list command"
    )
    options.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as out_dir=FOLDER",
    )
    command(_sql).add_argument("statement")
    commands.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1 if an input is missing or wrong, or a data test fails."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        purposes = {
            name: inspect.getdoc(function).splitlines()[0]
            for name, function in get_named_queries().items()
        }
        print(
            "".join(f"{name:28}{purpose}\n" for name, purpose in purposes.items()),
            end="",
        )
        return 0

    logging.basicConfig(
        filename=args.log_file, format="%(asctime)s %(levelname)s %(name)s: %(message)s"
    )
    logging.getLogger(__package__).setLevel(logging.INFO)
    call = Invocation(build_session(), args)
    try:
        with temporary_settings(call.spark, call.shuffle_settings()):
            result = args.action(call)
            if result is not None and args.save:
                result.write.parquet(args.save)
            elif result is not None:
                result.show(args.show, truncate=False)
    except (DataTestError, FileNotFoundError, ValueError) as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    return 0
