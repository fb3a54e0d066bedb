"""The stages of the corpus pipeline, each reading what the one before has written."""

import corpus_pipeline
from topuplens.llm import mixing
from topuplens.llm.common import stored


def test_the_result_can_be_read_in_the_mixed_order(spark):
    # Made-up texts, long enough for several blocks of each source.
    rows = [(i, f"w{i} " * (3000 + 500 * (i % 9)), "en", f"s{i % 7 % 3}", 0) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    placed = mixing.schedule(docs).orderBy("place.slot", "place.offset").collect()
    assert len({r.place.slot for r in placed}) > 5
    mixed = stored(corpus_pipeline.source_mix(spark, docs, ""), "mixed")
    # Read back in another order than they were written in.
    encoded = corpus_pipeline.token_ids(spark, mixed.orderBy("doc_id"), "")
    assert encoded.columns == ["doc_id", "place", "n_tokens", "ids"]
    assert [r.doc_id for r in encoded.orderBy("place").collect()] == [r.doc_id for r in placed]
