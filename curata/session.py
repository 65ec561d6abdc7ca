"""Session helpers: the shared work folder, fresh scratch folders and lineage cuts.

Jobs that write intermediate data use the folder the cluster names in ``spark.checkpoint.dir``;
that folder is shared by all executors, so a lost executor never loses written work.  Only a
local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared work folder of the session, set up on first use for local sessions only."""
    configured = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_SETTING, None
    )
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; a cluster job needs a shared folder for its work"
        )
    folder = tempfile.mkdtemp(prefix="curata-work-")
    spark.conf.set(CHECKPOINT_SETTING, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


#: The folders that this session named, which nobody else writes to.
_own_dirs: set[str] = set()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared work folder."""
    path = f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    _own_dirs.add(path)
    return path


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``fresh_dir`` named in this session, once nothing reads it any more."""
    if path not in _own_dirs:
        raise ValueError(f"{path} was not made by this session")
    _own_dirs.remove(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder so iterations stay short."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def set_for_now(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Settings of the session for what runs inside, restored afterwards."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


#: For jobs that hand whole texts to Python: both sides hold a batch, so its bytes are limited, not only
#: its rows.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 1024 * 1024)}


PARTITION_BYTES = 128 * 1024 * 1024


def scale_settings(input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Session settings sized to the input: enough shuffle partitions for ``partition_bytes``
    each (adaptive execution merges the small ones at run time and splits skewed ones), and
    scan splits of the same size."""
    partitions = max(200, -(-int(input_bytes) // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }


def apply_scale_settings(spark: SparkSession, input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> dict[str, str | None]:
    """Set ``scale_settings`` on the session, leaving any shuffle partition count that is
    already larger in place.  Returns what the settings were."""
    settings = scale_settings(input_bytes, partition_bytes)
    current = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    if current > int(settings["spark.sql.shuffle.partitions"]):
        settings["spark.sql.shuffle.partitions"] = str(current)
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    return before
