"""Build a study's tables in dependency order, skipping those that are already up to date."""

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill import __version__
from tallymill.concurrency import run_concurrently
from tallymill.operators.colocation import BucketLayout, marked_hot
from tallymill.operators.skew import get_shuffle_partitions
from tallymill.sources.loading import load_table
from tallymill.sources.location import Location
from tallymill.sources.reading import source_signature
from tallymill.sources.schemas import SOURCE_COLUMNS
from tallymill.sources.store import TableStore

logger = logging.getLogger(__name__)


class Step:
    """A pipeline step that builds an output table by applying ``analysis`` to its input tables and settings."""

    def __init__(
        self,
        table: str,
        analysis: Callable[..., DataFrame],
        /,
        *inputs: str,
        **settings: Any,
    ):
        self.table = table
        self.analysis = analysis
        self.inputs = inputs
        self.settings = settings


class BucketedStep(Step):
    """A step that buckets a copy of a table by ``key``, excluding keys in ``hot_keys_table`` from the buckets."""

    def __init__(self, table: str, source_table: str, hot_keys_table: str, key: str):
        super().__init__(table, marked_hot, source_table, hot_keys_table, key=key)


class Study:
    """A pipeline of named stages. Steps read only raw or earlier-stage tables, so a stage's steps run concurrently."""

    def __init__(self, **stages: Sequence[Step]):
        self.stages = stages
        available, required = set(SOURCE_COLUMNS), set()
        for stage, steps in stages.items():
            required.update(table for step in steps for table in step.inputs)
            if required - available:
                raise ValueError(
                    f"Stage {stage} reads {sorted(required - available)}, which no earlier stage builds."
                )
            available.update(step.table for step in steps)
        self.sources = [table for table in SOURCE_COLUMNS if table in required]


@dataclass(frozen=True)
class _Built:
    stage: str
    rows: DataFrame
    stamp: str
    reused: bool


def run(study: Study, source_dir: str, store: TableStore) -> DataFrame:
    """Load the study's sources and build its tables. Return each table's stage, status and row count.

    Each completed table is marked with a fingerprint of its lineage and reused while the fingerprint matches.
    This lets interrupted runs resume, and rebuilds only the tables affected by a changed source or setting.
    """
    tables: dict[str, _Built] = {}

    def load_source(table: str) -> _Built:
        lineage = source_signature(store.spark, source_dir, table)
        return _build_or_reuse_table(
            store,
            "load",
            table,
            lineage,
            lambda: load_table(source_dir, store, table),
            store.read,
        )

    def run_step(stage: str, step: Step) -> _Built:
        inputs = [tables[table] for table in step.inputs]
        lineage = f"{step.analysis.__qualname__}:{step.settings}:{[table.stamp for table in inputs]}"
        replace, read = store.replace, store.read
        if isinstance(step, BucketedStep):
            layout = BucketLayout(
                step.settings["key"], get_shuffle_partitions(inputs[0].rows)
            )
            lineage, replace, read = (
                f"{lineage}:{layout}",
                partial(layout.replace, store),
                partial(layout.read, store),
            )

        def write() -> DataFrame:
            return replace(
                step.table,
                step.analysis(*[table.rows for table in inputs], **step.settings),
            )

        return _build_or_reuse_table(store, stage, step.table, lineage, write, read)

    tables |= zip(
        study.sources,
        run_concurrently(store.spark, load_source, study.sources),
        strict=True,
    )
    for stage, steps in study.stages.items():
        tables |= zip(
            [step.table for step in steps],
            run_concurrently(store.spark, partial(run_step, stage), steps),
            strict=True,
        )
    return reduce(
        DataFrame.unionByName,
        [_summarize_table(name, table) for name, table in tables.items()],
    )


def _build_or_reuse_table(
    store: TableStore,
    stage: str,
    table: str,
    lineage: str,
    write: Callable[[], DataFrame],
    read: Callable[[str], DataFrame],
) -> _Built:
    fingerprint = hashlib.sha256(
        f"{__version__}:{table}:{lineage}".encode()
    ).hexdigest()
    marker = Location(store.spark, f"{store.path(table)}/_built_{fingerprint}")
    if marker.exists():
        logger.info("%s is up to date", table)
        return _Built(stage, read(table), fingerprint, reused=True)
    logger.info("Building %s", table)
    df = write()
    marker.touch()
    return _Built(stage, df, fingerprint, reused=False)


def _summarize_table(name: str, table: _Built) -> DataFrame:
    return table.rows.agg(
        F.lit(table.stage).alias("stage"),
        F.lit(name).alias("table_name"),
        F.lit("reused" if table.reused else "built").alias("status"),
        F.count("*").alias("row_count"),
    )
