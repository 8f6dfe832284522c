"""File and directory operations on any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import chain, compress

from py4j.java_gateway import JavaObject, JVMView, get_java_class
from pyspark.sql import SparkSession

from forecourt.session import map_concurrently

# Spark's readers skip directories whose names start with an underscore.
STAGING, SUPERSEDED = "_staging", "_superseded"

MAX_CONCURRENT_DIR_LISTINGS = 32


@dataclass(frozen=True)
class StoragePath:
    """A file or directory path. Handles only metadata and small marker files, never table data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, valid on every cluster node."""
        return self._file_system.makeQualified(self._handle).toString()

    def resolved(self) -> str:
        """Resolve an existing path to its physical location through any mount table."""
        return self._file_system.resolvePath(self._handle).toString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._file_system.makeQualified(self._handle).depth()

    def made(self) -> StoragePath:
        """Create this directory if it doesn't exist and return it."""
        self._file_system.mkdirs(self._handle)
        return self

    def exists(self) -> bool:
        return self._file_system.exists(self._handle)

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._file_system.getContentSummary(self._handle).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        return sorted(
            self._each(self._statuses(), "FileStatus.getPath", "Path.getName")
        )

    def file_names(self) -> list[str]:
        return self._names_where("FileStatus.isFile")

    def folder_names(self) -> list[str]:
        return self._names_where("FileStatus.isDirectory")

    def nested_names(self) -> list[tuple[str, str, bool]]:
        """Return ``(subdirectory name, entry name, is_file)`` for each direct child of every subdirectory."""
        jvm, subdirs = self.spark._jvm, self._statuses()
        subdirs.removeIf(_as_java_function(jvm, "Predicate", "FileStatus.isFile"))
        subdirs.replaceAll(
            _as_java_function(jvm, "UnaryOperator", "FileStatus.getPath")
        )

        def list_shard(shard_id: int) -> Iterator[tuple[str, str, bool]]:
            paths = self._array_of(
                "org.apache.hadoop.fs.Path",
                subdirs[shard_id::MAX_CONCURRENT_DIR_LISTINGS].toArray(),
            )
            statuses = self._list_of(self._file_system.listStatus(paths))
            return zip(
                self._each(
                    statuses, "FileStatus.getPath", "Path.getParent", "Path.getName"
                ),
                self._each(statuses, "FileStatus.getPath", "Path.getName"),
                (flag == "true" for flag in self._each(statuses, "FileStatus.isFile")),
            )

        shard_ids = range(min(len(subdirs), MAX_CONCURRENT_DIR_LISTINGS))
        return sorted(
            chain.from_iterable(
                map_concurrently(
                    self.spark, list_shard, shard_ids, MAX_CONCURRENT_DIR_LISTINGS
                )
            )
        )

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to ``target``, which must not exist, creating parent directories as needed."""
        self._file_system.mkdirs(target._handle.getParent())
        if target.exists() or not self._file_system.rename(
            self._handle, target._handle
        ):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._file_system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(self._handle, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def replace_with(self, write_fn: Callable[[str], None]) -> None:
        """Overwrite this directory with the output of ``write_fn``, which receives a nonexistent or empty directory.

        Existing data stays in place until the write succeeds, so ``write_fn`` may read it. It is then moved
        to a sibling ``_superseded`` directory, so an accidental overwrite can be recovered.
        """
        if not self.names():
            write_fn(self.path)
            return
        parent, _, name = self.qualified().rpartition("/")
        with StoragePath(self.spark, f"{parent}/").work_folder(STAGING) as staging_dir:
            write_fn((staging_dir / name).path)
            self.move_to(
                StoragePath(self.spark, parent) / SUPERSEDED / uuid.uuid4().hex / name
            )
            (staging_dir / name).move_to(self)

    def session_folder(self, prefix: str) -> StoragePath:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._new_folder(prefix)
        self._file_system.deleteOnExit(temp_dir._handle)
        return temp_dir

    @contextmanager
    def work_folder(self, prefix: str) -> Iterator[StoragePath]:
        """Yield a new, uniquely named subdirectory that is deleted when the block succeeds.

        On failure it is left in place so that the next run can resume from it.
        """
        work_dir = self._new_folder(prefix)
        yield work_dir
        self._file_system.delete(work_dir._handle, True)

    def _new_folder(self, prefix: str) -> StoragePath:
        return (self / f"{prefix}-{uuid.uuid4().hex}").made()

    def _names_where(self, predicate: str) -> list[str]:
        statuses = self._statuses()
        names = self._each(statuses, "FileStatus.getPath", "Path.getName")
        return sorted(
            compress(
                names, (flag == "true" for flag in self._each(statuses, predicate))
            )
        )

    def _statuses(self) -> JavaObject:
        """Return a Java list with the ``FileStatus`` of each entry in this directory."""
        if not self.exists():
            return getattr(self.spark._jvm, "java.util.ArrayList")()
        return self._list_of(self._file_system.listStatus(self._handle))

    def _list_of(self, array: JavaObject) -> JavaObject:
        fixed_size_list = getattr(self.spark._jvm, "java.util.Arrays").asList(
            self._array_of("java.lang.Object", array)
        )
        return getattr(self.spark._jvm, "java.util.ArrayList")(fixed_size_list)

    def _array_of(self, element_type: str, array: JavaObject) -> JavaObject:
        """Copy a Java array into one of ``element_type``. Py4J requires an exact type match for array arguments."""
        typed_array = self.spark.sparkContext._gateway.new_array(
            getattr(self.spark._jvm, element_type), len(array)
        )
        getattr(self.spark._jvm, "java.lang.System").arraycopy(
            array, 0, typed_array, 0, len(array)
        )
        return typed_array

    def _each(self, items: JavaObject, *getters: str) -> list[str]:
        """Apply a chain of getters to each item in a Java list and return the names or flags as strings.

        The loop runs in the JVM, since one Py4J call per file costs far more than the listing itself.
        """
        if not items:
            return []
        values = getattr(self.spark._jvm, "java.util.ArrayList")(items)
        for getter in getters:
            values.replaceAll(
                _as_java_function(self.spark._jvm, "UnaryOperator", getter)
            )
        return (
            getattr(self.spark._jvm, "org.apache.hadoop.util.StringUtils")
            .join("/", values)
            .split("/")
        )


@cache
def _as_java_function(jvm: JVMView, interface: str, getter: str) -> JavaObject:
    """Wrap a getter of a Hadoop file system class as a Java functional interface, like ``FileStatus::getPath``."""
    class_name, name = getter.split(".")
    method = get_java_class(
        getattr(jvm, f"org.apache.hadoop.fs.{class_name}")
    ).getMethod(name, None)
    method_handle = jvm.java.lang.invoke.MethodHandles.publicLookup().unreflect(method)
    interface_class = get_java_class(getattr(jvm, f"java.util.function.{interface}"))
    return jvm.java.lang.invoke.MethodHandleProxies.asInterfaceInstance(
        interface_class, method_handle
    )
