"""Results must be recoverable after executor loss, without the library installed on the workers."""

from saltveil.llm import queries
from tests.support import get_data_folder, run_recomputation_in_subprocess


def test_results_are_unchanged_after_recomputation(tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    shuffle_queries = [
        queries.source_mix,
        queries.repeated_lines,
        queries.language_model_scores,
        queries.duplicate_groups,
    ]
    for before, after in run_recomputation_in_subprocess(
        shuffle_queries, get_data_folder("sf0.001"), tmp_path
    ):
        assert before and after == before
