"""CLI for running any query in `opsloom.plans`, with its parameters exposed as options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from typing import Any, get_type_hints

from pyspark.sql import DataFrame

from opsloom.extracts.plain_loads import Mapped
from opsloom.finance.companies import COMPANIES, Company
from opsloom.functions.times import to_naive_utc
from opsloom.plans.catalog import get_all_queries
from opsloom.plans.loading.queries import warehouse_query
from opsloom.servicedesk.entities import Entity
from opsloom.session import build_session, releasing_stages
from opsloom.sinks.table import Warehouse


def moment(text: str) -> datetime:
    """Parse an ISO date or timestamp, or `now`, into a naive UTC datetime."""
    return to_naive_utc(
        datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    )


def hours(text: str) -> timedelta:
    """Parse a duration given in hours."""
    return timedelta(hours=float(text))


def company(text: str) -> Company:
    """Look up a known company by name, or parse a new one from `name[:prefix:origin]`."""
    return {known.name: known for known in COMPANIES}.get(text) or Company(
        *text.split(":")
    )


def mapped(text: str) -> Mapped:
    """Parse a field mapping from `field:column[:kind]`."""
    return Mapped(*text.split(":"))


_ARGPARSE_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    str: {},
    str | None: {},
    Sequence[str]: {"nargs": "+"},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    datetime: {"type": moment},
    timedelta: {"type": hours, "metavar": "HOURS"},
    tuple[str, str] | None: {"nargs": 2, "metavar": ("FIELD", "VALUE")},
    Sequence[Company]: {"type": company, "nargs": "+"},
    Sequence[Mapped]: {"type": mapped, "nargs": "+", "metavar": "FIELD:COLUMN[:KIND]"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per query."""
    parser = argparse.ArgumentParser(prog="opsloom", description="Run a job or report.")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in sorted(get_all_queries().items()):
        doc = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_options(subparser, query)
    compact = subparsers.add_parser(
        "compact", help="Fold the writes of tables into few files."
    )
    compact.add_argument(
        "warehouse", help="the folder that jobs were given as --output"
    )
    compact.add_argument("tables", nargs="*", help="default: all")
    return parser


def _add_options(
    subparser: argparse.ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    subparser.set_defaults(query=query)
    subparser.add_argument("data_dir", help="the folder of landed tables")
    hints = get_type_hints(query)
    defaults = dict(query.__kwdefaults__ or {})
    if hints.get("entity") is Entity:
        hints |= get_type_hints(Entity)
        defaults |= vars(defaults.pop("entity"))
    for name, default in defaults.items():
        flag = f"--{name.replace('_', '-')}"
        kwargs = _ARGPARSE_KWARGS_BY_TYPE[hints[name]]
        subparser.add_argument(
            flag, default=default, help="default: %(default)s", **kwargs
        )
    output_group = subparser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--show", type=int, default=20, metavar="N", help="print N result rows"
    )
    output_group.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    output_group.add_argument(
        "--explain", action="store_true", help="print the plan of the result"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in `argv`. Exceptions propagate so a scheduler can detect failures."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    if "query" not in options:
        warehouse = Warehouse(build_session("opsloom compact"), options["warehouse"])
        for name in options["tables"] or warehouse.table_names():
            warehouse.table(name).compact()
        return
    query, show, save, explain = map(options.pop, ("query", "show", "save", "explain"))
    is_read_only = query is warehouse_query or options.get("dry_run")
    if options.get("output", "") is None and not is_read_only:
        parser.error(f"{query.__name__} writes tables, so it needs --output")
    if get_type_hints(query).get("entity") is Entity:
        options["entity"] = Entity(
            **{name: options.pop(name) for name in get_type_hints(Entity)}
        )
    spark = build_session(f"opsloom {query.__name__}")
    with releasing_stages(spark):
        result = query(spark, **options)
        if explain:
            result.explain("formatted")
        elif save:
            result.write.parquet(save)
        else:
            result.show(show, truncate=40)
