"""Where jobs write their stage tables.

Jobs write each stage (merged, matched, cleaned, labelled, ...) as a Parquet
table and read it back.  That cuts the lineage, so a lost executor costs a
re-read of the last stage rather than a recomputation from raw files, and it
lets many reports share one labelled table.

A written stage carries a marker file named after a signature of the library
version, the stage's parameters and the size and modification time of every
source file.  A report that needs an upstream stage reads the written table
when the marker matches and rebuilds it otherwise; a job that produces a
stage always rebuilds and replaces it.

The root is the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import fleetspark

_MARKER_PREFIX = "_fleetspark_sig_"


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = None
    try:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    except Exception:
        value = None
    if not value:
        value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    return value or None


def shared_root(spark: SparkSession) -> str:
    """Root folder for stage tables, from the session's checkpoint setting."""
    root = _configured_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for its stage tables"
        )
    root = tempfile.mkdtemp(prefix="fleetspark-")
    spark.sparkContext.setCheckpointDir(root)
    return root


class Workspace:
    """Stage tables of one input folder under the shared root.

    The folder name is derived from the input location, so runs on other
    inputs do not collide.  Each run of a stage has a folder of its own and
    the newest finished one counts, so a rerun replaces a stage without
    breaking results that still read the run before.
    """

    def __init__(self, spark: SparkSession, source: str, root: str | None = None):
        self.spark = spark
        self.source = source.rstrip("/")
        where = self.source if "://" in self.source else os.path.abspath(self.source)
        key = hashlib.sha1(where.encode()).hexdigest()[:12]
        self.base = f"{(root or shared_root(spark))}/fleetspark/{key}"
        self._fingerprint: str | None = None

    # -- Hadoop file system helpers --------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        p, fs = self._fs_path(path)
        return bool(fs.exists(p))

    def _touch(self, path: str) -> None:
        p, fs = self._fs_path(path)
        fs.create(p, True).close()

    def source_fingerprint(self) -> str:
        """Digest of path, size and modification time of every source file."""
        if self._fingerprint is None:
            p, fs = self._fs_path(self.source)
            entries = []
            if fs.exists(p):
                it = fs.listFiles(p, True)
                while it.hasNext():
                    st = it.next()
                    entries.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
            self._fingerprint = hashlib.sha1(json.dumps(sorted(entries)).encode()).hexdigest()
        return self._fingerprint

    def signature(self, name: str, params=None) -> str:
        blob = json.dumps([fleetspark.__version__, name, params, self.source_fingerprint()],
                          sort_keys=True, default=str)
        return hashlib.sha1(blob.encode()).hexdigest()[:20]

    # -- stage tables ------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def _newest(self, name: str) -> str | None:
        """Folder of the last finished run of stage ``name``."""
        p, fs = self._fs_path(self.path(name))
        runs = [str(s.getPath()) for s in fs.listStatus(p)] if fs.exists(p) else []
        return max((r for r in runs if self._exists(f"{r}/_SUCCESS")), default=None)

    def save(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
             signature: str | None = None) -> DataFrame:
        """Write ``df`` as the newest run of stage ``name`` and read it back.

        Later reads of the stage see this run.  Results that still read an
        earlier run keep working.
        """
        path = f"{self.path(name)}/{time.time_ns():020}-{uuid.uuid4().hex[:8]}"
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if signature:
            self.mark(path, signature)
        # An empty partitioned table has no file to take the columns from.
        reader = self.spark.read.schema(df.schema) if partition_by else self.spark.read
        return reader.parquet(path)

    def load(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._newest(name))

    def is_current(self, name: str, params=None) -> bool:
        path = self._newest(name)
        return path is not None and self.is_marked(path, self.signature(name, params))

    def mark(self, path: str, signature: str) -> None:
        """Note beside a written result what it was made from."""
        self._touch(f"{path}/{_MARKER_PREFIX}{signature}")

    def is_marked(self, path: str, signature: str) -> bool:
        return self._exists(f"{path}/{_MARKER_PREFIX}{signature}")

    def stage(self, name: str, build: Callable[[], DataFrame], params=None, reuse: bool = True) -> DataFrame:
        """The stage table ``name``: read when ``reuse`` and current, else built and written."""
        if reuse and self.is_current(name, params):
            return self.load(name)
        return self.save(name, build(), signature=self.signature(name, params))
