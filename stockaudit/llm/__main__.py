"""Run with ``python -m stockaudit.llm``."""

import sys

from stockaudit.cli import main
from stockaudit.llm import queries

COMMANDS = (
    queries.warc_round_trip,
    queries.url_verdicts,
    queries.main_texts,
    queries.quality_verdicts,
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    queries.credential_findings,
    queries.training_windows,
    queries.packed_pieces,
    queries.bit_packed_tokens,
)

if __name__ == "__main__":
    sys.exit(main(queries=COMMANDS))
