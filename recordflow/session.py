"""Session settings the jobs rely on.

Jobs cut long lineage by writing a table to the folder that
``spark.checkpoint.dir`` names, or else to one under the warehouse.  Every
executor can reach both, so a written table survives the loss of the executor
that wrote it.
"""

from __future__ import annotations

import gc
import sys
import time
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Settings for a job session; the shuffle partition count is sized by the caller.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Run generated code the JIT can compile; wider stages fall back per stage.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder for written intermediate tables, shared by the driver and all executors."""
    named = spark.conf.get("spark.checkpoint.dir", None)
    return named or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"


def written(df: DataFrame) -> tuple[DataFrame, Callable[[], None]]:
    """``df`` as a table in the checkpoint folder, and a function that deletes that table."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/table-{uuid4().hex}"
    df.write.parquet(path)

    def delete() -> None:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)

    return spark.read.schema(df.schema).parquet(path), delete


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished jobs now.

    It deletes them once the driver's JVM has collected what refers to them,
    which in a long chain of large jobs can be too late for the disks.  Python
    lets go of its references in one round, the JVM in the next.
    """
    for _ in range(2):
        gc.collect()
        spark._jvm.System.gc()
        time.sleep(1)


def ship_by_value(function: Callable | None = None) -> None:
    """Pickle this package's functions, and those of ``function``'s module, by value, so workers need not have them installed."""
    import recordflow
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(recordflow)
    if function is not None and function.__module__ not in ("__main__", None):
        cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
