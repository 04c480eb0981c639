"""CLI entry point for the corpus jobs: ``python -m stallbook.llm JOB --data-dir FOLDER``."""

import sys

from stallbook.cli import main
from stallbook.llm import queries

JOB_GROUPS = {
    "Scanning a corpus": (
        queries.document_licenses,
        queries.document_secrets,
        queries.toxicity_scores,
    ),
    "Cleaning it": (
        queries.document_quality,
        queries.documents_without_repeated_lines,
        queries.duplicate_groups,
    ),
    "Preparing it for training": (
        queries.source_mix,
        queries.token_round_trip,
        queries.training_sequences,
    ),
}

if __name__ == "__main__":
    sys.exit(main(job_groups=JOB_GROUPS))
