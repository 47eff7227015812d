"""Command-line interface: ``python -m layover <job> ...``.

Arguments are derived from each job's signature: required parameters are positional and the rest are
options. Dataclasses expand to one argument per field, and callables are passed as ``module:name``.
"""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import pkgutil
import types
import typing
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from layover import jobs, plans
from layover.plans import sql, tables
from layover.session import build_session
from layover.streaming import counts, flights
from layover.workspace import materialize


def _import_submodules(package: types.ModuleType) -> list[types.ModuleType]:
    submodules = pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    return [importlib.import_module(module.name) for module in submodules]


def get_public_functions(modules: Sequence[types.ModuleType]) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in queries in ``layover.plans``, keyed by name."""
    return get_public_functions(
        [module for module in _import_submodules(plans) if module not in (sql, tables)]
    )


def query(spark: SparkSession, name: str, data_dir: str, output_path: str) -> DataFrame:
    """Run a built-in query on a directory of the standard tables and write the result as Parquet."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name}; choose from {', '.join(sorted(queries))}"
        )
    return materialize(queries[name](spark, data_dir), output_path)


def discover_jobs() -> dict[str, Callable]:
    return get_public_functions([*_import_submodules(jobs), counts, flights]) | {
        "query": query
    }


def _iter_parameters(target: Callable) -> Iterator[tuple[str, type, object]]:
    """Yield (name, type, default) for each non-session parameter, unwrapping optional types."""
    hints = typing.get_type_hints(target)
    for name, parameter in inspect.signature(target).parameters.items():
        param_type = hints[name]
        if isinstance(param_type, types.UnionType):
            param_type = typing.get_args(param_type)[0]
        if param_type is not SparkSession:
            yield name, typing.get_origin(param_type) or param_type, parameter.default


def _add_arguments(parser: argparse.ArgumentParser, target: Callable) -> None:
    options_by_type = {
        bool: {"action": "store_true"},
        Sequence: {"nargs": "+"},
        Callable: {"type": pkgutil.resolve_name},
    }
    for name, param_type, default in _iter_parameters(target):
        options = options_by_type.get(param_type, {"type": param_type})
        if dataclasses.is_dataclass(param_type):
            _add_arguments(parser, param_type)
        elif default is inspect.Parameter.empty:
            parser.add_argument(name, **options)
        else:
            flag = f"--{name.replace('_', '-')}"
            parser.add_argument(
                flag, default=default, help="default: %(default)s", **options
            )


def _build_kwargs(target: Callable, args: argparse.Namespace) -> dict[str, object]:
    return {
        name: (
            param_type(**_build_kwargs(param_type, args))
            if dataclasses.is_dataclass(param_type)
            else vars(args)[name]
        )
        for name, param_type, _ in _iter_parameters(target)
    }


def build_parser(
    offered: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="layover", description="Run a Layover job on Spark."
    )
    parser.add_argument(
        "--show", type=int, metavar="ROWS", help="print the first rows of the result"
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted((offered or discover_jobs()).items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    offered: Mapping[str, Callable] | None = None,
) -> None:
    args = build_parser(offered).parse_args(argv)
    spark = spark or build_session(f"layover {args.job.__name__}")
    result = args.job(spark, **_build_kwargs(args.job, args))
    if args.show and result is not None:
        result.show(args.show, truncate=False)
