"""Corpus queries return the expected schema and one row per input row on provided, edge-case and empty data."""

import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from farecraft.llm import queries, queries_sql
from tests.compare import assert_same_rows, run_sql

SCHEMAS = {
    queries.token_counts: "doc_id long, n_bytes long, n_tokens long, over_limit boolean",
    queries.html_extraction: "page_id long, url string, text string, n_chars long",
    queries.quality_classifier: "doc_id long, score double, predicted int, weak_label double",
    queries.exact_dedup: "doc_id long, keep_id long, group_size long, kept boolean, "
    "text_sha256 string",
    queries.language_id: "doc_id long, held_out boolean, lang_pred string, score double",
    queries.secret_scan: "doc_id long, n_assign long, n_access long, n_hex long, "
    "base_sha256 string, spans string",
    queries.jaccard_join: "doc_id long, class_id long, n_links long, class_size long, kept boolean",
    queries.decontamination: "doc_id long, n_words long, n_hit long, n_items long, "
    "items_sha256 string, contaminated boolean, n_spans long",
    queries.toxicity: "doc_id long, held_out boolean, score double, predicted int",
    queries.sentencepiece: "doc_id long, piece_ids array<int>, n_pieces long, round_trip boolean",
}
parametrize_datasets = pytest.mark.parametrize("data", ["given", "awkward", "empty"])


@parametrize_datasets
@pytest.mark.parametrize("query", SCHEMAS)
def test_returns_expected_schema_and_one_row_per_input_row(
    result_of, data_dirs, query, data
):
    result = result_of(query, data)
    expected_schema = StructType.fromDDL(SCHEMAS[query])
    assert (
        from_arrow_schema(result.schema).simpleString()
        == expected_schema.simpleString()
    )
    table_name = "pages" if query is queries.html_extraction else "documents"
    input_ids = pq.read_table(f"{data_dirs[data]}/{table_name}.parquet").column(0)
    assert result.column(0).sort().to_pylist() == input_ids.sort().to_pylist()
    for name in set(result.column_names) - {
        "doc_id",
        "page_id",
        "url",
        "keep_id",
        "class_id",
    }:
        assert result[name].null_count == 0
    if "score" in result.column_names:
        assert all(0 <= score <= 1 for score in result["score"].to_pylist())


@parametrize_datasets
@pytest.mark.parametrize(
    "query", [queries.exact_dedup, queries.jaccard_join, queries.decontamination]
)
def test_query_matches_reference_sql(result_of, data_dirs, query, data):
    sql = getattr(queries_sql, query.__name__.upper())
    assert_same_rows(result_of(query, data), run_sql(sql, data_dirs[data]))


@pytest.fixture
def beside(result_of, data_dirs, query):
    """Return a function that joins the query result for the provided corpus to one of its tables."""

    def join_with_table(table_name):
        source_df = pq.read_table(
            f"{data_dirs['given']}/{table_name}.parquet"
        ).to_pandas()
        return result_of(query, "given").to_pandas().merge(source_df, on="doc_id")

    return join_with_table


def compute_hash_buckets(df, n_buckets):
    return df.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_buckets)


@pytest.mark.parametrize("query", [queries.language_id])
def test_language_id_accuracy_on_held_out_documents(beside):
    df = beside("documents")
    assert df.held_out.equals(compute_hash_buckets(df, 5) == 0)
    assert (df.lang_pred == df.lang)[df.held_out].mean() >= 0.98


@pytest.mark.parametrize("query", [queries.toxicity])
def test_toxicity_false_positive_rate_on_held_out_documents(beside):
    df = beside("labels")
    assert df.held_out.equals(compute_hash_buckets(df, 4) == 2)
    assert (df.predicted == (df.score >= 0.3)).all()
    assert df[df.held_out & (df.toxic == 0)].predicted.mean() <= 0.03


def test_detects_toxicity_in_each_language_with_enough_labels(spark, given_dir):
    # The smaller corpus has only a handful of toxic labels outside its main language.
    data_dir = str(given_dir.parent / "sf0.1")
    scored_df = queries.toxicity(spark, data_dir).where("held_out").toPandas()
    for table_name in ("labels", "documents"):
        scored_df = scored_df.merge(
            pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas(), on="doc_id"
        )
    positive_rates = scored_df.groupby(["toxic", "lang"]).predicted.mean()
    assert positive_rates[0].max() <= 0.01 and positive_rates[1].min() >= 0.7


@pytest.mark.parametrize("query", [queries.quality_classifier])
def test_quality_predictions_agree_with_unseen_labels(beside):
    pass_rates = beside("labels").groupby("quality").predicted.mean()
    assert pass_rates[0] <= 0.05 and pass_rates[1] >= 0.97
