"""DuckDB SQL for the expected result of the single-search job."""

from sensefinder.plans.common_sql import search, build_statement
from sensefinder.plans.results_sql import SUMMARY_COLUMNS
from sensefinder.plans.single_search import EXAMPLE_DESCRIPTION


def _build_run_sql(profile: str, loaded: str, stored: str) -> str:
    return build_statement(
        search(
            profile,
            "run",
            f"SELECT 0 AS query_id, '{EXAMPLE_DESCRIPTION}' AS query, 15 AS top_n",
        ),
        f"""SELECT '{profile}' AS profile, rank, nullif(word, '') AS word, similarity,
                   nullif(definition, '') AS definition, (SELECT count(*) FROM {loaded}) AS loaded, {stored} AS stored,
                   results, top_word, printf('%.4f', max_similarity) AS max_text,
                   printf('%.4f', avg_similarity) AS avg_text, printf('%.4f', min_similarity) AS min_text
            FROM run_hits, (SELECT {SUMMARY_COLUMNS} FROM run_hits)""",
    )


_VOCAB_RUN = _build_run_sql(
    "vocab", loaded="dictionary_entries", stored="(SELECT count(*) FROM run_entries)"
)
_HASHED_RUN = _build_run_sql("hashed", loaded="run_entries", stored="NULL::BIGINT")

REPORTED_HITS = f"({_VOCAB_RUN}) UNION ALL ({_HASHED_RUN})"
