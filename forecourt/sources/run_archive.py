"""Bulk reads of run directories using Spark's built-in file sources, on any file system Spark supports.

These sources return no rows for empty or corrupt files, skip names that start with ``_`` or ``.``, and report
every file they discover to the driver. They are therefore given only the required paths, and the files they
listed are reconciled against the files they read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, endswith, expr, lit, startswith
from pyspark.sql.types import StructType

from forecourt.operators.run_files import RunFiles
from forecourt.session import (
    pickle_module_by_value,
    create_local_dataframe,
    run_concurrently,
)
from forecourt.sources.files import StoragePath
from forecourt.sources.scratch import Materializer, materialize

pickle_module_by_value(__name__)

# Disable glob expansion, since directory names may contain brackets or asterisks.
NO_GLOB_OPTIONS = {"__globPaths__": "false"}

# A Parquet file starts and ends with these magic bytes. One with no rows has a size in this range.
PARQUET_MAGIC = b"PAR1"
EMPTY_PARQUET_SIZE_RANGE = (12, 2**20)

# By default Spark launches one task per directory, and the task overhead far exceeds the cost of the listing.
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_PER_CORE = 4

FILE_KEY_COLUMNS = ("_folder", "_file")
FILE_METADATA_SCHEMA = (
    "folder string, file_name string, file_text string, header_no long, n_records long"
)
LINES_SCHEMA = "folder string, file_name string, line_no long, line string"


class RunTable(NamedTuple):
    """One Parquet table across all runs. Each DataFrame identifies files by ``_folder`` and relative path ``_file``."""

    rows: DataFrame
    files: DataFrame
    broken: DataFrame


@dataclass(frozen=True)
class RunRoot:
    """A root directory with one subdirectory per run."""

    location: StoragePath

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> RunRoot:
        return cls(StoragePath(spark, StoragePath(spark, root).qualified()))

    @cached_property
    def folders(self) -> list[str]:
        return self.location.folder_names()

    @cached_property
    def contents(self) -> list[tuple[str, str, bool]]:
        return self.location.nested_names()

    def read_files(
        self, file_names: Sequence[str], keep: Materializer = materialize
    ) -> RunFiles:
        """Read the named files from every run directory: ``.csv`` files line by line, others as whole text."""
        spark = self.location.spark
        csv_names = [name for name in file_names if name.endswith(".csv")]
        folders_df = create_local_dataframe(
            spark, [{"folder": name} for name in self.folders], FILE_METADATA_SCHEMA
        )
        (headers_df, lines_df), texts_df = run_concurrently(
            spark,
            lambda: self._read_lines(csv_names, keep),
            lambda: self._read_whole(
                [name for name in file_names if name not in csv_names]
            ),
        )
        files_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            [folders_df, headers_df, texts_df],
        )
        return RunFiles(keep(files_df.hint("rebalance")), lines_df)

    def read_table(
        self, table_name: str, schema: StructType, keep: Materializer = materialize
    ) -> RunTable:
        """Read the Parquet files in each run's ``table_name`` subdirectory, matching columns to ``schema`` by name.

        A file is reported in ``broken`` if it has no footer or returns fewer rows than its footer declares.
        """
        spark = self.location.spark
        join_keys = list(FILE_KEY_COLUMNS)
        reader = spark.read.format("parquet").options(
            ignoreCorruptFiles=True, pathGlobFilter="*.parquet"
        )
        scan_df = self._load(reader.schema(schema), [table_name], files=False)
        keyed_df = self._placed(scan_df, "_metadata.file_path", depth=2)
        rows_df = keep(keyed_df)
        files_df = self._listed(scan_df, depth=2)
        # Counting rows reads only the Parquet footers.
        valid_df = (
            keyed_df.groupBy(join_keys)
            .count()
            .join(rows_df.groupBy(join_keys).count(), [*join_keys, "count"])
        )
        unverified_files = files_df.join(valid_df, join_keys, "left_anti").collect()
        empty_files_df = self._rowless(
            [
                f"{self.location.path}/{folder}/{name}"
                for folder, name in unverified_files
            ],
            schema,
        )
        unverified_df = create_local_dataframe(
            spark, [row.asDict() for row in unverified_files], files_df.schema
        )
        return RunTable(
            rows_df,
            files_df,
            unverified_df.join(empty_files_df, join_keys, "left_anti"),
        )

    def list_files(self) -> DataFrame:
        """Return ``folder, file_name`` for every top-level file in each run directory, including hidden files."""
        records = [
            {"folder": folder, "file_name": name}
            for folder, name, is_file in self.contents
            if is_file
        ]
        return create_local_dataframe(
            self.location.spark, records, "folder string, file_name string"
        )

    def _read_whole(self, file_names: Sequence[str]) -> DataFrame:
        """Return one row per file with its full text. Unreadable files are treated as empty."""
        spark = self.location.spark
        if not file_names:
            return create_local_dataframe(spark, [], FILE_METADATA_SCHEMA)
        scan_df = self._load(
            spark.read.format("text").options(wholetext=True, ignoreCorruptFiles=True),
            file_names,
        )
        texts_df = self._listed(scan_df).join(
            self._placed(scan_df, "_metadata.file_path"), list(FILE_KEY_COLUMNS), "left"
        )
        return texts_df.selectExpr(
            "_folder AS folder",
            "_file AS file_name",
            "coalesce(value, '') AS file_text",
        )

    def _read_lines(
        self, file_names: Sequence[str], keep: Materializer
    ) -> tuple[DataFrame, DataFrame]:
        """Return DataFrames of headers (one row per file) and of lines. Large files are split across tasks."""
        spark = self.location.spark
        if not file_names:
            return create_local_dataframe(
                spark, [], FILE_METADATA_SCHEMA
            ), create_local_dataframe(spark, [], LINES_SCHEMA)
        scan_df = self._load(spark.read.format("text"), file_names).select(
            "value", "_metadata.*"
        )
        # The IDs increase within each file block. Materialize them, since another scan could assign different ones.
        lines_df = keep(
            self._placed(scan_df, "file_path").selectExpr(
                "_folder AS folder",
                "_file AS file_name",
                "file_block_start",
                "monotonically_increasing_id() AS line_no",
                "value AS line",
            )
        )
        first_lines_df = lines_df.groupBy("folder", "file_name").agg(
            expr("min(struct(file_block_start, line_no, line)) AS first"),
            expr("count_if(line != '') AS n_filled"),
        )
        headers_df = first_lines_df.selectExpr(
            "folder",
            "file_name",
            "first.line AS file_text",
            "first.line_no AS header_no",
            "n_filled - int(first.line != '') AS n_records",
        )
        return headers_df, lines_df.drop("file_block_start")

    def _rowless(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        """Return the keys of the Parquet files in ``paths`` that are fully written but contain no rows."""
        spark = self.location.spark
        if not paths:
            return create_local_dataframe(spark, [], "_folder string, _file string")

        def load(reader: DataFrameReader) -> DataFrame:
            scan_df = reader.options(ignoreCorruptFiles=True, **NO_GLOB_OPTIONS).load(
                paths
            )
            return self._placed(scan_df, "_metadata.file_path", depth=2)

        content = col("content")
        magic = lit(PARQUET_MAGIC)
        small_files_df = load(spark.read.format("binaryFile")).where(
            col("length").between(*EMPTY_PARQUET_SIZE_RANGE)
        )
        complete_df = small_files_df.where(
            startswith(content, magic) & endswith(content, magic)
        ).select(*FILE_KEY_COLUMNS)
        return complete_df.subtract(
            load(spark.read.format("parquet").schema(schema))
            .select(*FILE_KEY_COLUMNS)
            .distinct()
        )

    def _load(
        self, reader: DataFrameReader, names: Sequence[str], files: bool = True
    ) -> DataFrame:
        """Load each run's named files, or subdirectories if ``files`` is false. Spark raises if the root is missing."""
        spark = self.location.spark
        root = self.location.path.rstrip("/")
        reader = reader.options(recursiveFileLookup=True, **NO_GLOB_OPTIONS)
        paths = [
            f"{root}/{run}/{name}"
            for run, name, is_file in self.contents
            if name in names and is_file == files
        ]
        if not paths:
            return reader.load([] if self.location.exists() else [self.location.path])
        _limit_listing_parallelism(spark)
        # Sending the paths to the JVM as one string is far cheaper than one Py4J call per path.
        java_paths = (
            getattr(spark._jvm, "java.util.regex.Pattern")
            .compile("\0")
            .split("\0".join(paths))
        )
        return DataFrame(reader._jreader.load(java_paths), spark)

    def _listed(self, scan_df: DataFrame, depth: int = 1) -> DataFrame:
        # Fetching the URIs as one string is far cheaper than one Py4J call per URI. They never contain newlines.
        string_utils = getattr(
            scan_df.sparkSession._jvm, "org.apache.hadoop.util.StringUtils"
        )
        uris = string_utils.join("\n", scan_df._jdf.inputFiles()).split("\n")
        uris_df = create_local_dataframe(
            scan_df.sparkSession,
            [{"address": uri} for uri in uris if uri],
            "address string",
        )
        return self._placed(uris_df, "address", depth).select(*FILE_KEY_COLUMNS)

    def _placed(self, df: DataFrame, uri_column: str, depth: int = 1) -> DataFrame:
        """Filter to rows from files ``depth`` levels below a run directory, and add ``_folder`` and ``_file``."""
        path_expr = f"regexp_replace({uri_column}, '^[^:/]+:(//[^/]*)?/', '')"
        parts_expr = f"split(url_decode(replace({path_expr}, '+', '%2B')), '/')"
        root_depth = self.location.depth()
        return df.where(f"size({parts_expr}) = {root_depth + 1 + depth}").selectExpr(
            "*",
            f"get({parts_expr}, {root_depth}) AS _folder",
            f"array_join(slice({parts_expr}, {root_depth + 2}, {depth}), '/') AS _file",
        )


def unpack_run_files(archive_df: DataFrame, root: str) -> None:
    """Unpack an archive table with one row per file into run directories under ``root``.

    Spark's writers can't take file names from the data, so tasks write through PyArrow file systems instead.
    """
    spark = archive_df.sparkSession
    root_uri = quote(
        StoragePath(spark, root).made().resolved().replace("s3a://", "s3://", 1),
        safe="/:@",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            for record in batch.to_pylist():
                run_dir = f"{base_path}/{_validate_path_component(record['folder'])}"
                file_system.create_dir(run_dir)
                path = f"{run_dir}/{_validate_path_component(record['file_name'])}"
                with file_system.open_output_stream(path, compression=None) as stream:
                    stream.write(record["file_text"].encode())
            yield batch.select(["folder"])

    # Set the partition count so AQE doesn't coalesce: each row costs far more to write than its size suggests.
    repartitioned_df = archive_df.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "folder"
    )
    repartitioned_df.mapInArrow(write_partition, "folder string").write.format(
        "noop"
    ).mode("append").save()


def _limit_listing_parallelism(spark: SparkSession) -> None:
    """Cap listing parallelism so that each task lists many directories, unless it is already configured."""
    if spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            LISTING_PARALLELISM_KEY,
            str(LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism),
        )


def _validate_path_component(name: str) -> str:
    if name in ("", ".", "..") or "/" in name:
        raise ValueError(f"{name!r} isn't a plain file or folder name")
    return name
