"""Distributed file listing, reading and moving, run on the executors to scale with the file count.

Unlike Spark's readers, these functions never skip a file because of its name or size. Tasks access
storage through PyArrow, so it must be a shared mount, HDFS, S3, Google Cloud Storage or Azure.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from pricewright.session import get_shuffle_partitions
from pricewright.sources import files
from pricewright.sources.file_text import TextDecoder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_ENTRY_DDL = "path string, size_bytes long, written_at timestamp, is_folder boolean"
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size_bytes": pa.int64(),
        "written_at": pa.timestamp("us", "UTC"),
        "is_folder": pa.bool_(),
    }
)
_BATCH_BYTES = 8 << 20

# Maps Hadoop URI schemes to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
# Object stores, where a folder is only a key prefix.
_OBJECT_STORE_SCHEMES = ("s3", "gcs")


@dataclass(frozen=True)
class FolderLocation:
    """A serializable folder URI that a task can open."""

    scheme: str
    authority: str
    path: str

    def open(self) -> tuple[FileSystem, str]:
        """Return the file system and the folder's path within it, with a trailing slash."""
        scheme = _SCHEME_ALIASES.get(self.scheme, self.scheme)
        fs, root = FileSystem.from_uri(f"{scheme}://{self.authority}/")
        return fs, f"{root.rstrip('/')}{self.path.rstrip('/')}/"


def resolve_folder(spark: SparkSession, folder: str) -> FolderLocation:
    return FolderLocation(*files.address(spark, folder))


def can_open(spark: SparkSession, folder: str) -> bool:
    try:
        resolve_folder(spark, folder).open()
    except (pa.ArrowException, OSError):
        return False
    return True


def list_files(
    spark: SparkSession,
    folder: str,
    levels: int = 1,
    name_filter: Callable[[str], object] = bool,
) -> DataFrame:
    """Recursively list files with their relative `path`, `size_bytes` and `written_at`.

    Subfolders in the first `levels` levels are distributed across tasks. `name_filter` selects the
    folder's direct children. Every evaluation repeats the listing, so materialize it before reuse.
    """
    place = resolve_folder(spark, folder)
    entries_df = _list_children(spark, place, name_filter)
    for level in range(1, levels + 1):
        expand_level = partial(_expand_folders, place, level == levels)
        entries_df = _repartition_by_path(entries_df).mapInArrow(
            expand_level, _ENTRY_DDL
        )
    return entries_df.filter("NOT is_folder").drop("is_folder")


def with_content(files_df: DataFrame, folder: str, decode: TextDecoder) -> DataFrame:
    """Add each listed file's `content` as UTF-8, or a `fault` code if it cannot be read.

    The code is 'changed_or_gone' if the file is missing or no longer matches `size_bytes`,
    'no_permission', or the decoder's error code. Any other error fails the task, since it indicates
    a storage problem rather than a bad file.
    """
    place = resolve_folder(files_df.sparkSession, folder)

    def read_files(batches: Batches) -> Batches:
        fs, root = place.open()
        for batch in batches:
            start, results, n_bytes = 0, [], 0
            for end, file in enumerate(
                batch.select(["path", "size_bytes"]).to_pylist(), 1
            ):
                content, fault = _content(fs, root + file["path"], file["size_bytes"])
                if not fault:
                    content, fault = decode(content)
                results.append((content, fault))
                n_bytes += len(content or b"")
                if n_bytes >= _BATCH_BYTES or end == len(batch):
                    contents, faults = zip(*results)
                    chunk = batch[start:end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    yield chunk.append_column("fault", pa.array(faults, pa.string()))
                    start, results, n_bytes = end, [], 0

    output_schema = f"{files_df.schema.toDDL()}, content binary, fault string"
    return _repartition_by_path(files_df).mapInArrow(read_files, output_schema)


def move_children(
    spark: SparkSession,
    folder: str,
    target_dir: str,
    reference_dir: str,
    name_filter: Callable[[str], object],
) -> None:
    """Move children of `folder` to `target_dir`, for names in `reference_dir` that pass `name_filter`.

    Entries that were already moved are skipped, so a task or the whole call is safe to retry.
    """
    source = resolve_folder(spark, folder)
    target = resolve_folder(spark, target_dir)

    def move_entries(batches: Batches) -> Batches:
        (fs, source_root), (_, target_root) = source.open(), target.open()
        for batch in batches:
            for name in batch["path"].to_pylist():
                _move(fs, source_root + name, target_root + name)
            yield batch

    files.make_folder(spark, target_dir)
    entries_df = _repartition_by_path(
        _list_children(spark, resolve_folder(spark, reference_dir), name_filter)
    )
    entries_df.mapInArrow(move_entries, _ENTRY_DDL).write.format("noop").mode(
        "append"
    ).save()


def _repartition_by_path(entries_df: DataFrame) -> DataFrame:
    return entries_df.repartition(
        get_shuffle_partitions(entries_df.sparkSession), "path"
    )


def _list_children(
    spark: SparkSession, place: FolderLocation, name_filter: Callable[[str], object]
) -> DataFrame:
    def list_top_level(_: Batches) -> Batches:
        entries = _list_entries(*place.open(), "", recursive=False)
        mask = [bool(name_filter(name)) for name in entries["path"].to_pylist()]
        yield entries.filter(pa.array(mask, pa.bool_()))

    return spark.range(1, numPartitions=1).mapInArrow(list_top_level, _ENTRY_DDL)


def _expand_folders(
    place: FolderLocation, recursive: bool, batches: Batches
) -> Batches:
    """Yield file entries unchanged and replace each folder entry with its listing."""
    fs, root = place.open()
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"])).cast(_ENTRY_SCHEMA)
        for path in batch["path"].filter(batch["is_folder"]).to_pylist():
            yield _list_entries(fs, root, path, recursive)


def _list_entries(
    fs: FileSystem, root: str, path: str, recursive: bool
) -> pa.RecordBatch:
    selector = FileSelector(
        root + path, allow_not_found=bool(path), recursive=recursive
    )
    entries = [
        (
            _path(entry)[len(root) :],
            entry.size,
            (entry.mtime_ns or 0) // 1000,
            not entry.is_file,
        )
        for entry in fs.get_file_info(selector)
        if entry.type in (FileType.File, FileType.Directory)
    ]
    return pa.RecordBatch.from_struct_array(pa.array(entries, pa.struct(_ENTRY_SCHEMA)))


def _path(entry: FileInfo) -> str:
    """Return the path, escaping non-UTF-8 file names. Such files are listed but cannot be opened."""
    try:
        return entry.path
    except UnicodeDecodeError as error:
        if not entry.is_file:
            raise
        return error.object.decode(errors="backslashreplace")


def _content(
    fs: FileSystem, path: str, expected_size: int
) -> tuple[bytes | None, str | None]:
    try:
        with fs.open_input_file(path) as file:
            return (
                (file.read(expected_size), None)
                if file.size() == expected_size
                else (None, "changed_or_gone")
            )
    except FileNotFoundError:
        return None, "changed_or_gone"
    except PermissionError:
        return None, "no_permission"


def _move(fs: FileSystem, source: str, target: str) -> None:
    source_info, target_info = fs.get_file_info([source, target])
    if source_info.type == FileType.Directory and fs.type_name in _OBJECT_STORE_SCHEMES:
        for child in fs.get_file_info(FileSelector(source)):
            _move(fs, child.path, f"{target}/{child.base_name}")
    elif (
        source_info.type != FileType.NotFound and target_info.type == FileType.NotFound
    ):
        fs.move(source, target)
