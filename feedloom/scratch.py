"""Intermediate results, kept in the folder that ``spark.checkpoint.dir`` names so that they outlive executors."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

_staged_paths: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "staged", default=None
)


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the shared scratch directory. If none is configured, only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="feedloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/feedloom/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage with a reliable checkpoint."""
    get_scratch_dir(rows.sparkSession)
    # A checkpoint keeps its attribute IDs, which can make a join with the original ambiguous; toDF assigns new ones.
    return rows.checkpoint().toDF(*rows.columns)


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize ``rows`` and compute numeric, string or boolean aggregates in the same pass."""
    observation_name = uuid.uuid4().hex
    observed_df = rows.observe(
        observation_name,
        *(expr.alias(f"value_{i}") for i, expr in enumerate(aggregates)),
    )
    rows = materialize(observed_df)
    # Read the metrics from the executed plan, since an Observation blocks forever if its listener event is dropped.
    metrics = observed_df._jdf.queryExecution().observedMetrics().get(observation_name)
    if metrics.isEmpty():
        return rows, list(rows.agg(*aggregates).first())
    return rows, [metrics.get().get(i) for i in range(len(aggregates))]


def stage(
    rows: DataFrame, purpose: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize ``rows`` as Parquet, for wide DataFrames whose downstream steps benefit from column pruning."""
    spark = rows.sparkSession
    path = scratch_path(spark, purpose)
    if (staged_paths := _staged_paths.get()) is not None:
        staged_paths.append((spark, path))
    rows.write.options(**options or {}).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_staging() -> Iterator[None]:
    """On exit, delete the directories ``stage`` created in the block. Their DataFrames must not be read afterwards."""
    staged_paths = []
    token = _staged_paths.set(staged_paths)
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for spark, path in staged_paths:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            ).delete(hadoop_path, True)
