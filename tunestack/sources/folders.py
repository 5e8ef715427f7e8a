"""Single steps on a shared file system that a store needs to stay whole.

Each relies on one promise of Hadoop file systems: a folder is renamed, and a new
file created, either wholly or not at all.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _path(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def publish(df: DataFrame, staging: str, target: str, partition_by: list[str]) -> None:
    """Write ``df`` below ``staging`` and move it to the new folder ``target`` in one step.

    Readers of ``target`` see all rows or none, also if the job stops half-way.
    """
    spark = df.sparkSession
    written = f"{staging}/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(written)
    source, files = _path(spark, written)
    goal, _ = _path(spark, target)
    files.mkdirs(goal.getParent())
    if not files.rename(source, goal):
        raise OSError(f"cannot publish {written} as {target}")


@contextmanager
def only_writer(spark: SparkSession, folder: str, lease: float = 120.0, wait: float = 3600.0) -> Iterator[None]:
    """Hold ``folder``'s write lock, waiting up to ``wait`` seconds for other holders.

    The lock is a file that its holder touches while it works and removes afterwards.
    One not touched for ``lease`` seconds was left by a job that died, and no longer counts.
    """
    home, files = _path(spark, folder)
    files.mkdirs(home)
    deadline = time.monotonic() + wait
    while True:
        held = list(files.listStatus(home))
        if all(time.time() - f.getModificationTime() / 1000 > lease for f in held):
            own, _ = _path(spark, f"{folder}/{len(held)}")
            if files.createNewFile(own):
                break
        if time.monotonic() > deadline:
            raise TimeoutError(f"another job is writing: {folder}")
        time.sleep(0.5)
    done = threading.Event()

    def touch() -> None:
        while not done.wait(lease / 8):
            files.setTimes(own, int(time.time() * 1000), -1)

    keeper = threading.Thread(target=touch, daemon=True)
    keeper.start()
    try:
        yield
    finally:
        done.set()
        keeper.join()
        files.delete(own, False)
