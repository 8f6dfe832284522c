"""Cache the completed stages of a long-running job so that it can resume after an interruption.

Each stage is keyed by a hash of its input rows and settings. Changing either one selects a different
directory, so stale results are never reused. Each result is written to a staging path and then renamed
into place, which makes the write atomic.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from forecourt.functions.missing import quoted
from forecourt.sources.files import STAGING, StoragePath
from forecourt.sources.scratch import create_scratch_dir

RECORD_SUFFIX = ".json"


@dataclass(frozen=True)
class StageStore:
    """A directory of cached stage results. Not safe for concurrent jobs."""

    folder: StoragePath

    @classmethod
    def of(cls, df: DataFrame, work_dir: str | None) -> StageStore:
        """Return the store for ``df``'s content under ``work_dir``, or a new scratch store if ``work_dir`` is None."""
        spark = df.sparkSession
        if work_dir is None:
            return cls(StoragePath(spark, create_scratch_dir(spark, "stages")))
        (content_hash,) = df.agg(content_digest(df.columns)).first()
        return cls(StoragePath(spark, work_dir)).under(
            "input", {"columns": df.dtypes, "content": content_hash}
        )

    def under(self, name: str, params: Mapping[str, object]) -> StageStore:
        """Return a nested store keyed by ``name`` and a hash of ``params``."""
        digest = hashlib.sha256(
            json.dumps(params, sort_keys=True, default=str).encode()
        ).hexdigest()
        return StageStore(self.folder / f"{name}-{digest[:32]}")

    def table(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a cached table, computing and writing it on a cache miss."""
        target = self.folder / name
        if not target.exists():
            with self.folder.work_folder(STAGING) as staging_dir:
                compute().write.parquet((staging_dir / name).path)
                (staging_dir / name).move_to(target)
        return self.folder.spark.read.parquet(target.path)

    def value(self, name: str, compute: Callable[[], Any]) -> Any:
        """Return a cached JSON-serializable value, computing and writing it on a cache miss."""
        target = self.folder / f"{name}{RECORD_SUFFIX}"
        if not target.exists():
            self.record(name, compute())
        return json.loads(target.read_text())

    def record(self, name: str, value: Any) -> None:
        """Write a value as JSON under ``name``, which must not already exist."""
        staging_file = self.folder / f"{STAGING}-{uuid.uuid4().hex}"
        staging_file.write_text(json.dumps(value))
        staging_file.move_to(self.folder / f"{name}{RECORD_SUFFIX}")

    def records(self) -> list[Any]:
        """Return all stored JSON values."""
        file_names = [
            name for name in self.folder.names() if name.endswith(RECORD_SUFFIX)
        ]
        return [json.loads((self.folder / name).read_text()) for name in file_names]


def content_digest(columns: Sequence[str]) -> Column:
    """Build an aggregate expression for a content hash that is independent of row order and partitioning."""
    # xxhash64 skips nulls, so each value is followed by an IS NULL flag.
    hash_inputs = ", ".join(
        f"{quoted(name)}, {quoted(name)} IS NULL" for name in columns
    )
    hash_sums = ", ".join(
        f"sum(CAST(xxhash64({salt}, {hash_inputs}) AS decimal(20)))" for salt in (1, 2)
    )
    return expr(f"concat_ws(':', count(*), {hash_sums})")
