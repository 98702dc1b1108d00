"""Load outreach feeds, refresh the funnel and report on it."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reachline import plans
from reachline.catalog import Catalog
from reachline.functions.times import utc_now
from reachline.governance.access import register_views_for_role, read_table_as_role
from reachline.governance.grants import update_grants
from reachline.governance.policies import Grant
from reachline.jobs import bronze, daily, gold
from reachline.jobs.anonymize import OldNumbersRemainError, anonymize_unsubscribed
from reachline.jobs.maintenance import compact_table
from reachline.model import tables
from reachline.operators.frames import literal_table
from reachline.reports import health, lineage, operations, questions, views
from reachline.session import build_session
from reachline.sources.raw import STATEMENT_LOG, RawTables, read_table
from reachline.sources.warehouse import Warehouse
from reachline.streaming.ingest import start_landing_ingest

_OPTIONS = {
    "warehouse": {"help": "the warehouse folder"},
    "landing_folder": {"help": "the folder in which CSV files land"},
    "data": {"help": "a folder of Parquet tables, each named TABLE.parquet"},
    "as_of": {
        "help": "the clock, in UTC (default: now)",
        "type": datetime.fromisoformat,
    },
    "every": {"help": "how often to look for files (default: %(default)s)"},
    "keep_versions": {
        "help": "how many of the newest versions stay readable",
        "type": int,
    },
}


def run(
    warehouse: Warehouse, landing_folder: str, as_of: datetime | None = None
) -> DataFrame:
    """Load new files, refresh Silver and Gold, and show the change in funnel counts."""
    previous_snapshot = warehouse.snapshot()
    daily.load_and_refresh(warehouse, landing_folder, as_of or utc_now())
    return daily.diff_funnel_counts(previous_snapshot, warehouse.snapshot()).orderBy(
        "checkpoint_key"
    )


def watch(warehouse: Warehouse, landing_folder: str, every: str = "30 minutes") -> None:
    """Poll the landing folder continuously, loading and refreshing when new files arrive."""
    start_landing_ingest(
        warehouse, landing_folder, every, refresh=True
    ).awaitTermination()


def load(
    warehouse: Warehouse, landing_folder: str, as_of: datetime | None = None
) -> None:
    """Load new files into the raw tables."""
    bronze.load_landing(warehouse, landing_folder, as_of or utc_now())


def import_raw(warehouse: Warehouse, data: str) -> None:
    """Initialize a warehouse from externally loaded raw tables."""
    bronze.import_raw_tables(warehouse, RawTables.in_folder(warehouse.spark, data))


def refresh(warehouse: Warehouse) -> None:
    """Refresh Silver and Gold from the raw tables."""
    daily.refresh(warehouse)


def anonymize(warehouse: Warehouse) -> None:
    """Anonymize the NPIs of unsubscribed contacts, and fail if any stored copies remain."""
    try:
        anonymize_unsubscribed(warehouse)
    except OldNumbersRemainError as error:
        raise SystemExit(str(error)) from error


def onboard_brands(warehouse: Warehouse) -> DataFrame:
    """Add new business units and brands from the audience, and reassign their fact rows."""
    gold.roll_out_brands(warehouse)
    return warehouse.read(tables.DIM_BU_BRAND).orderBy("bu_brand_key")


def grant(warehouse: Warehouse, role: str, business_unit: str) -> DataFrame:
    """Grant a role access to a business unit, and show all grants."""
    update_grants(warehouse, grant=[Grant(role, business_unit)])
    return warehouse.read(tables.GRANTS)


def revoke(warehouse: Warehouse, role: str, business_unit: str) -> DataFrame:
    """Revoke a role's access to a business unit, and show the remaining grants."""
    update_grants(warehouse, revoke=[Grant(role, business_unit)])
    return warehouse.read(tables.GRANTS)


def superseded(warehouse: Warehouse, keep_versions: int = 10) -> DataFrame:
    """List folders not referenced by recent versions. Delete them only while no job is running."""
    unused_folders = warehouse.superseded(warehouse.snapshot(), keep_versions)
    path_rows = zip(map(warehouse.root.path, unused_folders))
    return literal_table(warehouse.spark, path_rows, "folder_to_delete string")


def compact(warehouse: Warehouse, table: str) -> None:
    """Compact a table fragmented by many small loads."""
    compact_table(warehouse, table)


def sql(warehouse: Warehouse, statement: str, role: str | None = None) -> DataFrame:
    """Run SQL against the consumer views and, given a role, the tables under its policies."""
    snapshot = warehouse.snapshot()
    if role:
        register_views_for_role(snapshot, role)
    return views.query_views(Catalog(snapshot).star, statement)


def ask(warehouse: Warehouse, question: str) -> DataFrame:
    """Answer a plain-English question about the funnel."""
    return questions.answer_questions(Catalog(warehouse.snapshot()).star, [question])


def lookup(warehouse: Warehouse, key: str) -> DataFrame:
    """Show one HCP's path through the funnel."""
    return lineage.look_up_in_star(Catalog(warehouse.snapshot()).star, key)


def read(warehouse: Warehouse, table: str, role: str) -> DataFrame:
    """Read a table, such as silver.subscriber, as a role may see it."""
    return read_table_as_role(warehouse.snapshot(), table, role)


def freshness(warehouse: Warehouse, as_of: datetime | None = None) -> DataFrame:
    """Show the time since each feed's last successful file load."""
    loads_df = bronze.get_successful_loads(warehouse.snapshot())
    return operations.ingest_freshness(loads_df, as_of or utc_now())


def rejected(warehouse: Warehouse) -> DataFrame:
    """List rejected files with their rejection reasons."""
    return bronze.get_rejected_files(warehouse.snapshot()).orderBy("file_path")


def check(warehouse: Warehouse, data: str, as_of: datetime | None = None) -> DataFrame:
    """Run all health checks. The statement log is read from the data folder."""
    statements_df = read_table(warehouse.spark, data, STATEMENT_LOG)
    return health.check_warehouse_health(
        warehouse.snapshot(), statements_df, as_of or utc_now()
    )


def query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a predefined query on a folder of Parquet tables."""
    queries_by_name = discover_queries()
    if name not in queries_by_name:
        raise SystemExit(f"no query is called {name}; the command 'queries' lists them")
    return queries_by_name[name](spark, data)


def queries() -> None:
    """List the predefined queries."""
    for name, function in discover_queries().items():
        print(f"{name:32}{_get_doc_summary(function)}")


_COMMANDS = (
    *(run, watch, load, import_raw, refresh, anonymize, superseded, compact),
    *(onboard_brands, grant, revoke),
    *(sql, ask, lookup, read, freshness, rejected, check, query, queries),
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find the public functions in ``reachline.plans`` that return a DataFrame, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, member in inspect.getmembers(module, inspect.isfunction):
            is_query = member.__annotations__.get("return") is DataFrame
            if (
                is_query
                and member.__module__ == module_info.name
                and not name.startswith("_")
            ):
                queries_by_name[name] = member
    return queries_by_name


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and print its result or write it to ``--output``."""
    arguments = vars(_build_parser().parse_args(argv))
    command, output, max_rows = (
        arguments.pop(name) for name in ("command", "output", "show")
    )
    if "warehouse" in arguments:
        arguments["warehouse"] = Warehouse(build_session(), arguments["warehouse"])
    if "spark" in inspect.signature(command).parameters:
        arguments["spark"] = build_session()

    result = command(**arguments)
    if result is not None and output:
        result.write.parquet(output)
    elif result is not None:
        result.show(max_rows, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    """Build the parser from the command signatures. Parameters with defaults become options."""
    parser = argparse.ArgumentParser(prog="reachline", description=__doc__)
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=100, help="how many rows to print otherwise"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in _COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = _get_doc_summary(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            arg_kwargs = _OPTIONS.get(parameter.name, {})
            if parameter.default is not parameter.empty:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(flag, default=parameter.default, **arg_kwargs)
            elif parameter.name != "spark":
                subparser.add_argument(parameter.name, **arg_kwargs)
    return parser


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]
