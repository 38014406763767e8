"""Each pipeline stage removes exactly the test documents injected for it."""

from zlib import crc32

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from farecraft.llm.queries import PIECE_MODEL, read_table
from farecraft.llm.texts import get_tokenizer_path
from farecraft.runtime import stored
from tests.llm.made_up import write_corpus, make_toxic_text, prose


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    toxic_texts = {n: make_toxic_text(n) for n in range(200, 240)}
    texts = {n: prose(n) for n in range(150)} | toxic_texts
    texts |= {
        300: texts[1],
        301: texts[2] + " Added.",
        302: f"{prose('x')} {prose('item', 30)}",
    }
    labels = [(n, int(n in toxic_texts)) for n in texts if n % 5]
    data_dir = write_corpus(
        tmp_path, list(texts.items()), labels, [(7, prose("item", 30))]
    )

    docs, removed_ids = read_table(spark, data_dir, "documents"), {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        input_df, docs = docs, stored(stage(spark, docs, data_dir))
        removed_ids[name] = {
            row.doc_id for row in input_df.join(docs, "doc_id", "left_anti").collect()
        }
    assert list(removed_ids.items()) == [
        ("toxicity", set(toxic_texts)),
        ("exact_dedup", {1}),
        ("jaccard_join", {301}),
        ("decontamination", {302}),
        ("sentencepiece", set()),
    ]
    reference_tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_MODEL)
    )
    for row in docs.collect():
        assert (
            row.piece_ids == reference_tokenizer.encode(texts[row.doc_id])
            and row.round_trip
        )


def test_toxicity_stage_trains_on_labels_held_out_during_evaluation(spark, tmp_path):
    toxic_texts = {
        n: make_toxic_text(n)
        for n in range(200, 360)
        if crc32(str(n).encode()) % 4 == 2
    }
    texts = {n: prose(n) for n in range(150)} | toxic_texts
    data_dir = write_corpus(
        tmp_path, list(texts.items()), [(n, int(n in toxic_texts)) for n in texts]
    )
    filtered_df = corpus_pipeline.remove_toxic(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    assert toxic_texts and {row.doc_id for row in filtered_df.collect()} == set(
        range(150)
    )


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_end_to_end_output_has_no_duplicate_texts(spark, data_dirs, data):
    result = corpus_pipeline.run(spark, data_dirs[data])
    assert result.columns[-3:] == ["piece_ids", "n_pieces", "round_trip"]
    texts = [row.text or "" for row in result.collect()]
    assert len(texts) == len(set(texts))
    assert bool(texts) == (data == "awkward")
