"""Operators preserve unrelated columns regardless of their names or types."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farecraft.llm import decontamination, language, pieces, quality, toxicity
from farecraft.llm.exact_dedup import drop_exact_duplicates
from farecraft.llm.html_extraction import extract_main_text
from farecraft.llm.jaccard_join import drop_near_duplicates
from farecraft.llm.piece_model import read_piece_model
from farecraft.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from farecraft.llm.secret_scan import scan_secrets
from farecraft.llm.texts import ROW_BYTES, balanced_slices, get_tokenizer_path
from farecraft.llm.token_counts import count_tokens
from tests.llm.made_up import documents, prose, deterministic_settings

CONFLICTING_COLUMNS = (
    "row key tag salt node name digest bucket count score spans item_ids n_hit n_tokens fold toxic "
    "draw secrets piece_ids lang_pred host cohort cohorts n_chars kept _salt with.dot"
).split()


def benchmark(docs):
    return docs.selectExpr("doc_id AS item_id", "'in no document' AS text")


def fit_dummy_toxicity_model(docs):
    return toxicity.fit_toxicity_model(
        docs, docs.selectExpr("doc_id", "0 AS toxic", "text")
    )


FILTERS = {
    "exact": drop_exact_duplicates,
    "near": drop_near_duplicates,
    "toxic": lambda docs: toxicity.drop_toxic(docs, fit_dummy_toxicity_model(docs)),
    "contaminated": lambda docs: decontamination.drop_contaminated(
        docs, benchmark(docs)
    ),
    "spans": lambda docs: decontamination.remove_contaminated_spans(
        docs, benchmark(docs)
    ),
}
ANNOTATORS = {
    "n_tokens": lambda docs: count_tokens(docs, get_tokenizer_path(WORD_TOKENIZER)),
    "secrets": scan_secrets,
    "score": lambda docs: quality.score_quality(docs, quality.fit_quality_model(docs)),
    "lang_pred": lambda df: language.identify_language(
        df, language.learn_profiles(df, "doc_id")
    ),
    "piece_ids": lambda df: pieces.encode_pieces(
        df, read_piece_model(get_tokenizer_path(PIECE_MODEL))
    ),
    "n_hit": lambda docs: decontamination.find_contamination(docs, benchmark(docs)),
}


@pytest.fixture(scope="module")
def docs(spark):
    df = documents(spark, [prose(1), prose(2), None])
    return df.withColumns(
        {name: F.create_map(F.lit(name), "doc_id") for name in CONFLICTING_COLUMNS}
    )


@pytest.mark.parametrize("name", FILTERS)
def test_filters_return_clean_rows_unchanged(docs, name):
    result = FILTERS[name](docs)
    assert result.dtypes == docs.dtypes
    assert result.sort("doc_id").collect() == docs.sort("doc_id").collect()


@pytest.mark.parametrize("output", ANNOTATORS)
def test_annotators_overwrite_only_their_output_columns(docs, output):
    result = ANNOTATORS[output](docs)
    assert result.columns[: len(docs.columns)] == docs.columns
    assert result.columns.count(output) == 1
    for row in result.collect():
        assert not isinstance(row[output], dict)
        assert row["with.dot"] == {"with.dot": row.doc_id}


def test_extraction_ignores_other_columns(docs):
    result = extract_main_text(
        docs.withColumn("url", F.lit("a")), "doc_id", html_column="text"
    )
    assert [row.text for row in result.sort("page_id").collect()] == [
        prose(1),
        prose(2),
        "",
    ]


def test_invalid_utf8_bytes_are_replaced(spark):
    invalid_df = spark.sql("SELECT 0L AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert ANNOTATORS["n_tokens"](invalid_df).select("n_bytes").first()[0] == len(
        "a�b".encode()
    )


def test_filtering_on_output_column_evaluates_udf_once(docs, capsys):
    ANNOTATORS["n_tokens"](docs).filter("n_tokens > 5").select("n_bytes").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


@deterministic_settings
@given(st.lists(st.integers(0, 900)), st.integers(1, 3000))
def test_slices_cover_all_rows_and_respect_target_size(sizes, target_bytes):
    slices = list(
        balanced_slices(
            pa.array(["x" * size for size in sizes], pa.string()), target_bytes
        )
    )
    assert [size for row_slice in slices for size in sizes[row_slice]] == sizes
    for row_slice in slices:
        row_sizes = [size + ROW_BYTES for size in sizes[row_slice]]
        assert sum(row_sizes) <= target_bytes + max(row_sizes)
