from collections import Counter

import corpus_pipeline
from saltveil.llm.queries import read_vocabulary
from tests.llm.corpus import generate_text, write_documents


def test_pipeline_filters_deduplicates_mixes_and_tokenizes(spark, tmp_path):
    bodies = {
        doc_id: " ".join(generate_text(doc_id, 100).split()) for doc_id in range(24)
    }
    rows = [
        (doc_id, f"Shared Menu\n{body}", "aa", "abc"[doc_id % 3])
        for doc_id, body in bodies.items()
    ]
    rows += [
        (50, "12 345 !!!", "aa", "a"),
        (51, None, None, "a"),
        (52, f"{bodies[0]} more", "aa", "a"),
        rows[3],
    ]
    result = corpus_pipeline.run(
        spark, write_documents(spark, tmp_path, rows)
    ).collect()

    token_bytes = read_vocabulary(spark).pieces()
    for row in result:
        assert (
            b"".join(token_bytes[token_id] for token_id in row.token_ids).decode()
            == bodies[row.doc_id]
        )
        assert row.round_trip and row.n_tokens == len(row.token_ids)
    # A word budget equal to 36 documents is split 5:2:1, with each source capped at 16 documents.
    assert Counter(row.source for row in result) == {"a": 16, "b": 13, "c": 7}
    assert max(Counter(row.doc_id for row in result).values()) == 2
