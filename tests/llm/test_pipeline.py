"""End-to-end tests for the corpus pipeline, from raw documents to packed sequences."""

import re
from collections import Counter

import corpus_pipeline
from loanrisk.sources.inputs import read_table
from tests.llm.support import documents, make_documents_df, with_conflicting_columns
from tests.support import data_folder


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    shared_df = read_table(spark, data_folder("sf0.001"), "documents")
    base_doc = (
        shared_df.filter("lang = 'en' AND n_chars > 3000").orderBy("doc_id").first()
    )
    words = base_doc.text.split()
    # The API key is a fake test value.
    text_with_secret = " ".join(words[::2]) + " api_key=Zq81LmXw0Tp44Rv"
    edge_case_rows = [
        (900, None),
        (901, ""),
        (902, "Добрый день", None),
        (903, base_doc.text + " the end"),
        (904, text_with_secret),
        (907, " ".join(words[::5])),
        (906, " ".join(words[::5])),
    ]
    edge_case_rows += [(905, " ".join(words[::3]), None, None)] * 2 + [
        (None, " ".join(words[::-1] * 100))
    ]
    docs_df = with_conflicting_columns(
        shared_df.union(documents(spark, edge_case_rows))
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    accepted, deduplicated, redacted, mixed = (df.collect() for df in stage_dfs[:-1])

    def count_by_id(rows):
        return Counter(row.doc_id for row in rows)

    rejected = Counter(docs_df.collect()) - Counter(accepted)
    assert {900, 901, 902} <= set(count_by_id(rejected))
    assert all(len(set((row.text or "").split())) < 10 for row in rejected)
    assert [
        count_by_id(deduplicated)[doc_id]
        for doc_id in (base_doc.doc_id, 903, 904, 905, None)
    ] == [1, 0, 1, 1, 1]
    assert (count_by_id(deduplicated)[906], count_by_id(deduplicated)[907]) == (1, 0)
    assert len({row.text for row in deduplicated}) == len(deduplicated)

    assert count_by_id(redacted) == count_by_id(deduplicated)
    changed = Counter(redacted) - Counter(deduplicated)
    assert 904 in count_by_id(changed)
    assert all(
        "[REDACTED]" in row.text and row.n_chars == len(row.text) for row in changed
    )
    assert not any(re.search("Zq81|[0-9a-f]{16}", row.text) for row in redacted)

    assert set(mixed) < set(redacted) and max(count_by_id(mixed).values()) == 3
    assert count_by_id(piece for piece in pieces if piece.start == 0) == count_by_id(
        mixed
    )
    assert all(len(piece.ids) == piece.length for piece in pieces)


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
