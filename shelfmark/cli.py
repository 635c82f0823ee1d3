"""Load, maintain and analyse a collection of publication records."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfmark import schemas
from shelfmark.plans import (
    deliveries,
    derived_tables,
    downloads,
    exports,
    keyword_loading,
    metadata_loading,
    upkeep,
)
from shelfmark.plans.warehouse import Warehouse
from shelfmark.queries.catalog import QUERIES
from shelfmark.session import build_session
from shelfmark.sources.collection import Collection, create_entries
from shelfmark.sources.dumps import read_lines
from shelfmark.sources.tables import FILE_BYTES
from shelfmark.streaming import jobs
from shelfmark.streaming.running import Pace, read_arrivals, read_arriving_dumps

_read_dump_lines_stream = partial(read_arrivals, schema=schemas.DUMP_LINES_SCHEMA)
_read_metadata_stream = partial(read_arrivals, schema=schemas.METADATA_SCHEMA)
_read_keywords_stream = partial(read_arrivals, schema=schemas.KEYWORDS_SCHEMA)

_STREAMS = {
    "dump-files": (jobs.ingest_dump_lines, [read_arriving_dumps]),
    "dump-lines": (jobs.ingest_dump_lines, [_read_dump_lines_stream]),
    "recent-metadata": (jobs.maintain_recent_metadata, [_read_metadata_stream]),
    "journal-summary": (jobs.maintain_journal_summary, [_read_metadata_stream]),
    "keyword-quality": (jobs.monitor_keyword_quality, [_read_keywords_stream]),
    "document-match": (
        jobs.match_documents,
        [_read_metadata_stream, _read_keywords_stream],
    ),
}


def _load_archives(
    spark: SparkSession,
    archive_folder: str,
    output_folder: str,
    as_of_year: int | None = None,
) -> DataFrame:
    """Load new metadata archives, checkpointing progress, and rebuild the tables."""
    metadata_loading.load_new_archives(spark, archive_folder, output_folder)
    metadata_loading.publish_loaded_metadata(spark, output_folder, as_of_year)
    return metadata_loading.archive_load_report(spark, output_folder)


def _upsert_metadata(
    spark: SparkSession, dump_paths: list[str], output_folder: str
) -> DataFrame:
    """Upsert plain metadata dumps into the stored table by document key."""
    return deliveries.upsert_metadata(
        read_lines(spark, dump_paths), Warehouse(spark, output_folder)
    )


def _append_keywords(
    spark: SparkSession, dump_paths: list[str], output_folder: str
) -> DataFrame:
    """Append rows from plain keyword dumps that are not already in the stored table."""
    return deliveries.append_keywords(
        read_lines(spark, dump_paths), Warehouse(spark, output_folder)
    )


def _add_lowercase(spark: SparkSession, output_folder: str) -> DataFrame:
    """Add lower-case title, author and journal columns to the stored recent table."""
    return derived_tables.add_lowercase_columns(Warehouse(spark, output_folder))


def _roll_over(
    spark: SparkSession, output_folder: str, as_of_year: int | None = None
) -> DataFrame:
    """Roll the stored recent table over to a new as-of year."""
    warehouse = Warehouse(spark, output_folder)
    changes = derived_tables.roll_recent_window(
        Collection(spark, output_folder), warehouse, as_of_year
    )
    return changes.groupBy("change").count()


def _refresh(
    spark: SparkSession, output_folder: str, as_of_year: int | None = None
) -> None:
    """Rebuild the stored clean and recent tables if the merged table or the as-of year has changed."""
    rebuilt = derived_tables.refresh_derived(
        Warehouse(spark, output_folder), as_of_year
    )
    print(f"Rebuilt: {', '.join(rebuilt) or 'nothing'}")


def _compact(
    spark: SparkSession, output_folder: str, table: str, file_bytes: int = FILE_BYTES
) -> None:
    """Compact a stored table's small files and upserts, and print the obsolete paths."""
    for path in upkeep.compact_and_vacuum(
        Warehouse(spark, output_folder)[table], file_bytes
    ).left:
        print(path)


def _export(
    spark: SparkSession,
    output_folder: str,
    table: str,
    file_bytes: int = exports.DUMP_BYTES,
) -> None:
    """Export a stored table as dump files for a relational database, and print their paths."""
    warehouse = Warehouse(spark, output_folder)
    exports.export_dumps(warehouse[table].read(), table, warehouse, file_bytes)
    for dump in warehouse[f"{table}_export"].read().toLocalIterator():
        print(dump.path)


def _lookup(spark: SparkSession, output_folder: str, keys: list[str]) -> DataFrame:
    """Fetch the stored metadata rows for the given document keys."""
    return Warehouse(spark, output_folder)[schemas.METADATA_TABLE].lookup(
        create_entries(spark, keys)
    )


def _validate_options(function: Callable, **options: object) -> dict[str, object]:
    """Return the options that are not None. Exit with an error if ``function`` doesn't accept one of them."""
    provided = {name: value for name, value in options.items() if value is not None}
    for name in provided.keys() - inspect.signature(function).parameters.keys():
        raise SystemExit(f"{function.__name__} takes no --{name.replace('_', '-')}.")
    return provided


def _stream(
    spark: SparkSession,
    stream: str,
    input_folders: list[str],
    output_folder: str,
    interval: str | None = None,
    as_of_year: int | None = None,
) -> None:
    """Run a streaming job that updates a table from new files in a folder (plain keyword dumps or Parquet)."""
    job, readers = _STREAMS[stream]
    if len(input_folders) != len(readers):
        raise SystemExit(f"{stream} reads {len(readers)} input folder(s).")
    input_streams = [
        read(spark, folder) for read, folder in zip(readers, input_folders)
    ]
    options = _validate_options(job, as_of_year=as_of_year)
    job(
        *input_streams, Warehouse(spark, output_folder), Pace(interval), **options
    ).awaitTermination()


def _query(
    spark: SparkSession,
    query: str,
    data_dir: str,
    output_folder: str | None = None,
    as_of_year: int | None = None,
) -> DataFrame:
    """Run a built-in query. If an output folder is given, write the result there under results/."""
    query_fn = QUERIES[query]
    query_output_folder = (
        output_folder
        if "output_folder" in inspect.signature(query_fn).parameters
        else None
    )
    result = query_fn(
        spark,
        data_dir,
        **_validate_options(
            query_fn, output_folder=query_output_folder, as_of_year=as_of_year
        ),
    )
    return (
        Warehouse(spark, f"{output_folder}/results")[query].replace(result)
        if output_folder
        else result
    )


_COMMANDS = {
    "unpack": downloads.unpack_archives,
    "build-metadata": metadata_loading.build_metadata,
    "load-archives": _load_archives,
    "merge-slices": metadata_loading.merge_slices,
    "build-keywords": keyword_loading.build_keywords,
    "convert-dumps": keyword_loading.dump_to_parquet,
    "load-stage": keyword_loading.load_stage,
    "upsert-metadata": _upsert_metadata,
    "append-keywords": _append_keywords,
    "add-lowercase": _add_lowercase,
    "roll-over": _roll_over,
    "refresh": _refresh,
    "compact": _compact,
    "export": _export,
    "lookup": _lookup,
    "stream": _stream,
    "query": _query,
}

# Each command exposes the function parameters listed here. Parameters with a default become optional flags.
_ARGUMENTS = {
    "archive_folder": {"help": "folder with the downloaded archives"},
    "chunk_folder": {"help": "folder with staged *.parquet.gz chunks"},
    "dump_paths": {"nargs": "+", "help": "plain dump files, folders or wildcards"},
    "input_folders": {
        "nargs": "+",
        "help": "folders in which files arrive; metadata first, then keywords",
    },
    "data_dir": {"help": "folder with the collection's tables"},
    "output_folder": {"help": "folder of the stored tables"},
    "keys": {"nargs": "+", "help": "document keys"},
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "one of the names that the command list prints",
    },
    "stream": {"choices": _STREAMS},
    "as_of_year": {
        "type": int,
        "help": "the last year that counts as recent, or as plausible",
    },
    "table": {"help": "name of a stored table"},
    "file_bytes": {"type": int, "help": "the size of one file"},
    "supersede": {
        "action": "store_true",
        "help": "replace dumps of the same name that came from another folder",
    },
    "chunk_rows": {"type": int, "help": "the most rows in one Parquet file"},
    "interval": {
        "help": 'keep running and look for files this often, such as "5 minutes"'
    },
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfmark", description=__doc__)
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(function),
            description=_get_docstring_summary(function),
        )
        for parameter in inspect.signature(function).parameters.values():
            arg_spec = _ARGUMENTS.get(parameter.name)
            if arg_spec and parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **arg_spec)
            elif arg_spec:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=parameter.default,
                    **arg_spec,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    rows_to_show = arguments.pop("show")
    if command == "list":
        for name, query in sorted(QUERIES.items()):
            print(f"{name:32}{_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelfmark").setLevel(logging.INFO)
    result = _COMMANDS[command](build_session(), **arguments)
    if result is not None and rows_to_show:
        result.show(rows_to_show, truncate=60)
