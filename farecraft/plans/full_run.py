"""Resumable entry point that runs all five pipeline stages."""

import hashlib
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farecraft.keys import ZONE
from farecraft.operators.policy import filter_recommended, compute_policy_totals
from farecraft.plans import stages
from farecraft.plans.workspace import CELL_POLICY, MODEL_METRICS, Workspace
from farecraft.runtime import run_concurrently
from farecraft.settings import DEFAULTS, Settings
from farecraft.sources.files import read_json, write_record
from farecraft.sources.trips import union_files

log = logging.getLogger(__name__)

STAGES = ("clean", "panel", "explore", "diagnose", "price")


def run_all_stages(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    settings: Settings = DEFAULTS,
    resume: bool = True,
) -> DataFrame:
    """Build all tables, exports and reports from trip files; return one row of summary metrics.

    Stages already completed for the same files and settings are skipped, so an interrupted run
    can resume. Other stages overwrite their outputs. If ``resume`` is false, every stage is rerun.
    """
    trips = union_files(spark, inputs)
    workspace = Workspace(spark, output)
    fingerprint = _compute_fingerprint(spark, inputs, settings)
    completed_stages = [
        stage
        for stage in STAGES
        if resume
        and read_json(spark, _completion_marker_path(output, stage)) == fingerprint
    ]
    # Clear all stale markers before writing any output, in case this run is interrupted.
    clear_completion_markers(workspace, keep=completed_stages)

    def run_stage(
        stage: str, stage_fn: Callable[..., DataFrame], *input_dfs: DataFrame
    ) -> None:
        if stage in completed_stages:
            log.info("stage %s has finished before", stage)
            return
        stage_fn(workspace, *input_dfs, settings)
        write_record(spark, _completion_marker_path(output, stage), fingerprint)

    run_stage("clean", stages.run_clean, trips)
    run_stage("panel", stages.run_panel)
    run_concurrently(
        spark,
        partial(run_stage, "explore", stages.run_explore),
        partial(run_stage, "diagnose", stages.run_diagnose),
        partial(run_stage, "price", stages.run_price),
    )
    return headline_figures(workspace)


def _completion_marker_path(output: str, stage: str) -> str:
    return f"{output}/_finished/{stage}.json"


def clear_completion_markers(workspace: Workspace, keep: Sequence[str] = ()) -> None:
    """Force the next full run to rerun stages not in ``keep``. Required after a manual stage run."""
    for marker_path in (
        _completion_marker_path(workspace.root, stage)
        for stage in STAGES
        if stage not in keep
    ):
        if read_json(workspace.spark, marker_path):
            write_record(workspace.spark, marker_path, None)


def _compute_fingerprint(
    spark: SparkSession, inputs: Sequence[str], settings: Settings
) -> str:
    """Return a hash that changes with any setting, or when a file is added, removed or modified."""
    # The binaryFile source lists files in parallel and only reads them if content is selected.
    files = spark.read.format("binaryFile").load(list(inputs), recursiveFileLookup=True)
    file_stats = files.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    )
    return hashlib.sha256(repr((*file_stats.first(), settings)).encode()).hexdigest()


def headline_figures(workspace: Workspace) -> DataFrame:
    """Return one row of summary metrics for the outputs stored in a workspace."""
    cleaning_report = workspace.read_report("clean")
    counts = {
        "rows_original": cleaning_report["rows_original"],
        "rows_clean": cleaning_report["rows_after_fpmile_clip"],
        "cells": workspace.read_report("panel")["cells"],
    }
    cell_policy = workspace.table(CELL_POLICY)
    model_metrics = workspace.table(MODEL_METRICS).select(
        F.struct("mae", "rmse", "coef_log_price_zh")
    )
    zone_count = filter_recommended(cell_policy).agg(F.count_distinct(ZONE))
    return (
        compute_policy_totals(cell_policy)
        .withColumns(
            {"errors": model_metrics.scalar(), "policy_zones": zone_count.scalar()}
        )
        .select(
            *(F.lit(count).cast("long").alias(name) for name, count in counts.items()),
            "errors.*",
            "policy_cells",
            "policy_zones",
            "coverage_pct",
            "uplift_total_pct",
        )
    )
