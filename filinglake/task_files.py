"""List, read and write whole files on the executors.

Spark's file sources hold the full file listing in driver memory, skip empty files and names that start with a dot
or an underscore, and fail on names containing a colon. These functions support any name and any number of files.
They use Arrow's file systems, so the storage must be supported by Arrow: a shared mount, HDFS, S3, GCS or Azure.
"""

import errno
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv, fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from filinglake import files
from filinglake.scaling.joins import union_all
from filinglake.scratch import materialize
from filinglake.session import (
    BATCH_BYTES,
    get_fixed_partition_count,
    limit_arrow_batch_size,
)
from filinglake.shipping import ship_library

ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "is_folder": pa.bool_(),
    }
)
ENTRIES_PER_BATCH = 4096
MISSING_FILE_INFO = fs.FileInfo("", fs.FileType.NotFound)

BYTES_PER_TASK = 128 << 20
# Opening a file takes about as long as reading this many bytes.
FILE_OPEN_COST_BYTES = 64 << 10


def can_open(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` is on a file system that Arrow can open."""
    try:
        fs.FileSystem.from_uri(_arrow_uri(spark, folder))
    except (OSError, pa.ArrowException):
        return False
    return True


def estimate_task_count(spark: SparkSession, file_count: int) -> int:
    """Estimate the number of tasks needed to process ``file_count`` small files."""
    return max(
        get_fixed_partition_count(spark),
        math.ceil(file_count * FILE_OPEN_COST_BYTES / BYTES_PER_TASK),
    )


def list_files(paths: DataFrame, folder: str) -> DataFrame:
    """Return the relative ``path``, ``size`` and ``modified_at`` of each distinct file at or below any input ``path``.

    A path that does not exist, or escapes ``folder``, gets a row with a null size. The tree is traversed breadth-first,
    with each level's directories distributed across tasks. On a mount, even a huge flat directory only streams its
    file names through one task, and the metadata lookups are distributed across all tasks. Other storage returns a
    directory listing all at once, so there ``paths`` should list the files of huge directories explicitly.
    """
    spark = paths.sparkSession
    schema = from_arrow_schema(ENTRY_SCHEMA)
    uri = _arrow_uri(spark, folder)
    num_tasks = get_fixed_partition_count(spark)

    def map_distinct_paths(entries: DataFrame, func: Callable) -> DataFrame:
        distinct_paths = (
            entries.select("path").repartition(num_tasks, "path").distinct()
        )
        return materialize(distinct_paths.mapInArrow(partial(func, uri=uri), schema))

    levels = [map_distinct_paths(paths, look_up_paths)]
    while not levels[-1].where("is_folder").isEmpty():
        levels.append(map_distinct_paths(levels[-1].where("is_folder"), list_folders))
    explicit_df, *nested_dfs = (level.where("NOT is_folder") for level in levels)
    if not nested_dfs:
        return explicit_df.drop("is_folder")
    discovered_df = union_all(nested_dfs)
    resolved_df = map_distinct_paths(discovered_df.where("size IS NULL"), look_up_paths)
    return (
        union_all([explicit_df, discovered_df.where("size IS NOT NULL"), resolved_df])
        .dropDuplicates(["path"])
        .drop("is_folder")
    )


def estimate_read_cost() -> Column:
    """Return a listed file's ``size`` plus the fixed cost of opening it, in bytes."""
    return (F.col("size") + FILE_OPEN_COST_BYTES).alias("size")


def repartition_files_by_size(listed: DataFrame) -> DataFrame:
    """Repartition the output of :func:`list_files`, scaling the partition count with the total read cost."""
    file_count, total_cost = (
        listed.agg(F.count("*"), F.sum(estimate_read_cost())).fillna(0).first()
    )
    num_tasks = max(
        1,
        min(file_count, listed.sparkSession.sparkContext.defaultParallelism),
        math.ceil(total_cost / BYTES_PER_TASK),
    )
    return listed.repartition(num_tasks, "path")


def read_texts(listed: DataFrame, folder: str) -> DataFrame:
    """Add each file's UTF-8 ``body`` without a shuffle. It is null if the file is missing or access is denied."""
    schema = listed.withColumn("body", F.lit(None).cast("binary")).schema
    binary_df = listed.mapInArrow(
        partial(_read_files, uri=_arrow_uri(listed.sparkSession, folder)), schema
    )
    return binary_df.withColumn("body", F.col("body").cast("string"))


def read_csv_records(
    listed: DataFrame, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Explode each row into one row per record of its CSV file, header included, adding string ``columns``.

    Unquoted empty fields are null. A missing file yields no rows; a record with the wrong field count raises an error.
    """
    schema = listed.withColumns(
        dict.fromkeys(columns, F.lit(None).cast("string"))
    ).schema
    read_batches = partial(
        _read_csv_batches,
        uri=_arrow_uri(listed.sparkSession, folder),
        columns=list(columns),
    )
    return listed.mapInArrow(read_batches, schema)


def write_text_files(chunks: DataFrame, folder: str, file_count: int = 0) -> None:
    """Write one file per relative ``path`` by concatenating its ``text`` chunks in ``place`` order.

    Each file is written to a temporary path and renamed when complete, so a failed or retried task cannot corrupt it.
    If ``file_count`` is given, the number of tasks scales with it.
    """
    spark = chunks.sparkSession
    sorted_df = chunks.repartition(
        estimate_task_count(spark, file_count), "path"
    ).sortWithinPartitions("path", "place")
    write_partition = partial(_write_files, uri=_arrow_uri(spark, folder))
    result_df = sorted_df.selectExpr("path", "binary(text) AS text").mapInArrow(
        write_partition, "path string"
    )
    result_df.write.format("noop").mode("append").save()


def look_up_paths(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """Look up the metadata of each ``path`` under ``uri`` on an executor. Missing or invalid paths get a null size."""
    file_system, root = fs.FileSystem.from_uri(uri)

    def stat_path(path: str) -> fs.FileInfo:
        if "\0" in path or not {"", ".", ".."}.isdisjoint(path.split("/")):
            return MISSING_FILE_INFO
        try:
            return file_system.get_file_info(f"{root}/{path}")
        except OSError as error:
            # Any other error may be transient, so re-raise it and let Spark retry the task.
            if error.errno not in (errno.EACCES, errno.ENAMETOOLONG):
                raise
            return MISSING_FILE_INFO

    return _to_record_batches(
        {"path": path, **_file_info_to_entry(stat_path(path))}
        for path in _iter_paths(batches)
    )


def list_folders(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """List each directory ``path`` on an executor, in small batches. On a mount, sizes are left null for now."""
    file_system, root = fs.FileSystem.from_uri(uri)

    def iter_entries(path: str) -> Iterator[dict]:
        if isinstance(file_system, fs.LocalFileSystem):
            with suppress(FileNotFoundError), os.scandir(
                f"{root}/{path}".encode()
            ) as dir_entries:
                for entry in dir_entries:
                    yield {
                        "path": f"{path}/{entry.name.decode(errors='replace')}",
                        "is_folder": entry.is_dir(),
                    }
        else:
            for info in file_system.get_file_info(
                fs.FileSelector(f"{root}/{path}", allow_not_found=True)
            ):
                yield {"path": f"{path}/{info.base_name}", **_file_info_to_entry(info)}

    return _to_record_batches(
        entry for path in _iter_paths(batches) for entry in iter_entries(path)
    )


def _arrow_uri(spark: SparkSession, folder: str) -> str:
    """Return the Arrow URI of ``folder``. Also prepares the session, since callers are about to run Arrow tasks."""
    ship_library(spark)
    limit_arrow_batch_size(spark)
    return quote(files.qualify_path(spark, folder), safe=":/@").replace(
        "s3a://", "s3://", 1
    )


def _file_info_to_entry(info: fs.FileInfo) -> dict:
    return {
        "size": info.size,
        "modified_at": info.mtime,
        "is_folder": info.type == fs.FileType.Directory,
    }


def _iter_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[str]:
    return (path for batch in batches for path in batch["path"].to_pylist())


def _to_record_batches(entries: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(entries, ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, ENTRY_SCHEMA)


def _read_files(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = fs.FileSystem.from_uri(uri)

    def read_bytes(path: str) -> bytes | None:
        try:
            with file_system.open_input_stream(
                f"{root}/{path}", compression=None
            ) as stream:
                return stream.readall()
        except (FileNotFoundError, PermissionError):
            return None

    for batch in batches:
        bodies, buffered_bytes = [], 0
        for stop, path in enumerate(batch["path"].to_pylist(), start=1):
            bodies.append(read_bytes(path))
            buffered_bytes += len(bodies[-1] or b"")
            if buffered_bytes >= BATCH_BYTES or stop == len(batch):
                yield batch[stop - len(bodies) : stop].append_column(
                    "body", pa.array(bodies, pa.binary())
                )
                bodies, buffered_bytes = [], 0


def _read_csv_batches(
    batches: Iterable[pa.RecordBatch], uri: str, columns: list[str]
) -> Iterator[pa.RecordBatch]:
    parse_options = csv.ParseOptions(newlines_in_values=True)
    convert_options = csv.ConvertOptions(
        check_utf8=False,
        column_types=dict.fromkeys(columns, pa.string()),
        null_values=[""],
        strings_can_be_null=True,
        quoted_strings_can_be_null=False,
    )

    def parse_csv(body: bytes) -> pa.Table:
        read_options = csv.ReadOptions(
            use_threads=False, block_size=len(body) + 1, column_names=columns
        )
        return csv.read_csv(
            pa.BufferReader(body), read_options, parse_options, convert_options
        )

    for batch in _read_files(batches, uri):
        if parsed := {
            row_idx: parse_csv(body)
            for row_idx, body in enumerate(batch["body"].to_pylist())
            if body
        }:
            passthrough = batch.drop_columns("body").take(
                np.repeat(list(parsed), list(map(len, parsed.values())))
            )
            csv_arrays = [
                column.combine_chunks()
                for column in pa.concat_tables(parsed.values()).columns
            ]
            yield pa.record_batch(
                passthrough.columns + csv_arrays,
                names=passthrough.schema.names + columns,
            )


def _write_files(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = fs.FileSystem.from_uri(uri)
    chunks = (chunk for batch in batches for chunk in _concat_text_by_path(batch))
    for path, file_chunks in groupby(chunks, itemgetter(0)):
        target_path = f"{root}/{path}"
        temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        file_system.create_dir(target_path.rpartition("/")[0])
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as stream:
            for _, text in file_chunks:
                stream.write(text)
        file_system.move(temp_path, target_path)
    yield from ()


def _concat_text_by_path(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Buffer]]:
    """Return the ``path`` and concatenated text (a zero-copy slice) of each run of consecutive rows with one path."""
    runs = pc.run_end_encode(batch["path"])
    texts = batch["text"].cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    run_offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)[
        [0, *runs.run_ends.to_pylist()]
    ]
    return zip(
        runs.values.to_pylist(),
        (data[start:end] for start, end in pairwise(run_offsets.tolist())),
    )
