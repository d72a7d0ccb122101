"""DuckDB SQL for the expected results of the end-to-end pipeline."""

from sensefinder.plans.common_sql import search, build_statement
from sensefinder.plans.loading_sql import INGESTED_RECORDS, LINE_RECORDS


def _results_sql(profile: str, records_sql: str) -> str:
    return build_statement(
        f"loaded AS (SELECT *, row_number() OVER (ORDER BY word NULLS LAST, definition) AS entry_id FROM ({records_sql}))",
        search(profile, "run", entries="loaded"),
        "SELECT query_id, rank, word, similarity, definition FROM run_hits",
    )


HASHED_RESULTS = _results_sql("hashed", LINE_RECORDS)
VOCAB_RESULTS = _results_sql("vocab", INGESTED_RECORDS)
