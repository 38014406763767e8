"""Extract the main text of web pages with wrappers induced from pages of the same host.

A first pass counts lines across all pages of each host and shuffles only hashes. For alignment,
pages are then hash-partitioned into cohorts of a few dozen, so large hosts do not cause skew.
Each cohort is joined with those of its lines that are constant on the host. Pages are shuffled once.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farecraft.llm.html_tree import parse_page
from farecraft.llm.texts import with_kernel_columns, balanced_slices, sanitize_text
from farecraft.llm.wrappers import CONSTANT_SHARE, MIN_PAGES, Wrapper, fingerprint_page
from farecraft.operators.lookup import Lookup
from farecraft.runtime import stored

COHORT_PAGES = 48
# A cohort of very large pages is aligned in several chunks of about this size.
COHORT_BYTES = 8 << 20

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"


def _fingerprint_pages(sources: pa.Array) -> list[tuple]:
    return list(
        zip(
            *(fingerprint_page(parse_page(s)) for s in sources.to_pylist()), strict=True
        )
    )


def _find_constant_lines(fingerprints_df: DataFrame) -> DataFrame:
    """Return each ``line`` that is constant at its path on a ``host``, with its ``pages`` count."""
    counts_df = stored(
        fingerprints_df.groupBy("host", "content")
        .agg(F.min("entries").alias("entries"))
        .select("host", F.inline("entries"))
        .groupBy("host", "path", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= MIN_PAGES)
    )
    path_totals_df = counts_df.filter(F.isnull("line")).select(
        "host", "path", F.col("pages").alias("filled")
    )
    return (
        Lookup(path_totals_df, ["host", "path"])
        .attach(counts_df.filter(F.isnotnull("line")))
        .filter(F.col("pages") >= CONSTANT_SHARE * F.col("filled"))
        .select("host", "line", "pages")
    )


def _extract_cohort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        constants = {
            entry["line"]: entry["pages"]
            for entry in batch["constants"][0].as_py() or ()
        }
        # Alignment depends on page order, which is nondeterministic after a shuffle.
        batch = batch.drop_columns("constants").sort_by("html")
        for chunk in balanced_slices(batch["html"], COHORT_BYTES):
            sources = batch["html"][chunk].to_pylist()
            pages = {source: parse_page(source) for source in dict.fromkeys(sources)}
            wrapper = Wrapper(list(pages.values()), constants)
            texts = pa.array(
                [wrapper.main_text(pages[s]) for s in sources], batch["html"].type
            )
            yield batch[chunk].select(["page_id", "url"]).append_column("text", texts)


def extract_main_text(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    cohort_pages: int = COHORT_PAGES,
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its ``n_chars`` for each row.

    Character references are decoded, whitespace within a block collapses to one space, and blocks
    are joined by newlines; ``<br>`` also ends a block. Null HTML and pages without an article yield
    empty text. Pages without a URL are grouped as one host. If a host has only one distinct page,
    no template can be induced, so extraction relies on that page's structure alone.
    """
    host = F.regexp_extract(F.lower(sanitize_text(url_column)), _HOST_PATTERN, 1)
    keyed_pages_df = pages.select(
        F.col(id_column).alias("page_id"),
        F.col(url_column).alias("url"),
        sanitize_text(html_column).alias("html"),
        F.xxhash64(host).alias("host"),
    ).withColumn("draw", F.xxhash64("page_id", "url", "html"))
    fingerprint_schema = "content long, entries array<struct<path: long, line: long>>"
    fingerprints_df = stored(
        with_kernel_columns(
            keyed_pages_df,
            [F.col("html")],
            fingerprint_schema,
            lambda: _fingerprint_pages,
        ).select("host", "draw", "content", "entries")
    )
    cohort_counts_df = fingerprints_df.groupBy("host").agg(
        F.ceil(F.count("*") / cohort_pages).alias("cohorts")
    )
    cohort_lookup = Lookup(cohort_counts_df, ["host"])

    def assign_cohorts(df: DataFrame) -> DataFrame:
        cohort = F.pmod("draw", "cohorts")
        return (
            cohort_lookup.attach(df)
            .withColumn("cohort", cohort)
            .drop("draw", "cohorts")
        )

    constants_df = (
        Lookup(_find_constant_lines(fingerprints_df), ["host", "line"])
        .attach(
            assign_cohorts(fingerprints_df)
            .select("host", "cohort", F.inline("entries"))
            .dropna(subset="line")
        )
        .filter(F.isnotnull("pages"))
        .groupBy("host", "cohort")
        .agg(F.collect_set(F.struct("line", "pages")).alias("constants"))
    )
    output_schema = keyed_pages_df.select(
        "page_id", "url", F.col("html").alias("text")
    ).schema
    return (
        assign_cohorts(keyed_pages_df)
        # A sort-merge join adds the constants after the shuffle, so they are not shuffled per page.
        .join(constants_df.hint("merge"), ["host", "cohort"], "left")
        .groupBy("host", "cohort")
        .applyInArrow(_extract_cohort, output_schema.toNullable())
        .withColumn("n_chars", F.length("text").cast("long"))
    )
